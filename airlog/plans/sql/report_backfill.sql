-- report_backfill: DuckDB statement of the query's result over the stored tables.
WITH
weekly AS (
  SELECT * EXCLUDE (air_sec) FROM dated
  WHERE AirDate BETWEEN DATE '2026-01-05' AND DATE '2026-03-29' AND (air_sec IS NULL OR air_sec NOT BETWEEN 7200 AND 21599)
),
labelled AS (
  SELECT row_number() OVER () AS rid, w.*, z.TimeZone, o.Group_Owners, p.Weekbreak, p.DayNum,
         CASE WHEN regexp_full_match(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS air_sec
  FROM weekly w
  LEFT JOIN zone z ON w.MarketCode = z.k
  LEFT JOIN owner o ON w.Station = o.k
  LEFT JOIN wpart p ON w.AirDay = p.k
),
first_rule AS (
  SELECT l.rid, arg_min_null(r.daypart, r.rule_no) AS daypart, min(r.rule_no) AS rule_no
  FROM labelled l JOIN rules r
    ON r.ntwrk = l.Network AND r.tz = l.TimeZone AND r.dow = l.AirDay
   AND l.air_sec BETWEEN r.s AND r.e
  GROUP BY l.rid
),
enriched AS (
  SELECT l.Agency,
    l.Advertiser,
    l.Product,
    l.Estimate,
    l.MarketCode,
    CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS MktRank,
    l.Market,
    l.Network,
    l.Station,
    l.Medium,
    l.WeekOf,
    l.DemoOrder,
    l.demo,
    l.BuyRotation,
    l.BuyFm_To,
    l.BuyPgmName,
    l.LengthOfSpot,
    l.BuyCommercial,
    l.BuyDayPart,
    l.AirDate,
    l.AirDay,
    l.AirTime,
    CASE WHEN regexp_full_match(trim(l.DurationCml, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.DurationCml, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS DurationCml,
    l.AirISCI,
    l.ISCI_ADID_Title,
    l.AirProgram,
    l.EstRatings,
    CASE WHEN regexp_full_match(trim(l.ActRatings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.ActRatings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS ActRatings,
    CASE WHEN regexp_full_match(trim(l.ActImpression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.ActImpression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS ActImpression,
    l.RtgSource,
    l.BuyCount,
    CASE WHEN regexp_full_match(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS AirCount,
    l.AirDetectedEvent,
    l.ActRatingDisply,
    l.NationalMktCount,
    l.NationalMktMin,
    l.ActImpressionDisplay,
    l.ReportFlag,
    l.TimeZone, l.Group_Owners, l.Weekbreak, l.DayNum,
    coalesce(fr.daypart, '') AS Daypart,
    CASE WHEN l.Group_Owners IS NULL THEN 'Unassigned' ELSE '' END AS TEST,
    CASE WHEN l.Group_Owners IS NULL THEN 'Unassigned' ELSE '' END || coalesce(l.Group_Owners, '') AS GroupOwners,
    CAST(trunc(coalesce(CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS BIGINT)::VARCHAR || '-' || coalesce(l.Market, '') AS Rk_Mkt,
    CASE WHEN l.AirISCI IS NULL THEN NULL ELSE substr(l.AirISCI, 12, 1) END AS Designation,
    coalesce(CASE WHEN regexp_full_match(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0) / 7 AS Avg_Day
  FROM labelled l LEFT JOIN first_rule fr ON fr.rid = l.rid
),
matched AS (
  SELECT date_trunc('week', e.AirDate)::DATE AS report_week, e.AirTime, m.market_rank AS Rank, m.market_name AS Market, m.call_sign AS Station,
    m.affiliation AS Affiliation, m.owner AS Owner, e.Agency, e.Product,
    coalesce(e.ActRatings, 0) AS ActRatings, e.demo AS DEMO, e.AirProgram,
    coalesce(e.ActImpression, 0) AS ActImpression, e.AirISCI, e.ISCI_ADID_Title, e.Daypart,
    coalesce(e.DurationCml, 0) AS DurationCml, e.AirDate, coalesce(e.AirCount, 0) AS AirCount,
    e.RtgSource, e.WeekOf, e.Designation, e.AirDay, pn.Translation, e.Weekbreak,
    coalesce(CASE WHEN regexp_full_match(e.DayNum, '[+-]?[0-9]+') THEN TRY_CAST(e.DayNum AS BIGINT) END, 0) AS DayNum,
    e.DemoOrder, m.mkt_type AS MKT_Type, m.sta_type AS STA_Type
  FROM enriched e JOIN station_master m ON e.Station = m.call_sign
  LEFT JOIN pname pn ON e.Product = pn.k
),
weeks(report_week) AS (SELECT * FROM (VALUES (DATE '2026-01-05'), (DATE '2026-01-12'), (DATE '2026-01-19'), (DATE '2026-01-26'), (DATE '2026-02-02'), (DATE '2026-02-09'), (DATE '2026-02-16'), (DATE '2026-02-23'), (DATE '2026-03-02'), (DATE '2026-03-09'), (DATE '2026-03-16'), (DATE '2026-03-23'))),
silent AS (
  SELECT k.report_week, m.* FROM station_master m, weeks k
  WHERE NOT EXISTS (SELECT 1 FROM weekly w WHERE w.Station = m.call_sign
                    AND date_trunc('week', w.AirDate)::DATE = k.report_week)
),
report AS (
  SELECT report_week, AirTime, Rank, Market, Station, Affiliation, Owner, Agency, Product, ActRatings, DEMO, AirProgram,
    ActImpression, AirISCI, ISCI_ADID_Title, Daypart, DurationCml, AirDate, AirCount, RtgSource, WeekOf,
    Designation, AirDay, Translation, Weekbreak, DayNum, DemoOrder, 0.0 AS DAY_HH, MKT_Type, STA_Type,
    CASE WHEN DayNum = 1 THEN DurationCml ELSE 0.0 END AS M_F_length,
    0.0 AS AD25_54EST_RTG_, 0.0 AS HHEST_RTG_, 0.0 AS AD25_54EST_IMP, 0.0 AS HH_UE, 0.0 AS HHEST_IMP,
    0.0 AS AD25_54UE, 0.0 AS HHEST_RTG, 0.0 AS AD25_54EST_RTG, 0.0 AS HH_RTG_F, 0.0 AS AD25_54_RTG_F,
    ActImpression AS TIMP, DurationCml / 60 AS Length_in_Min, ActRatings AS TRP
  FROM matched
  UNION ALL
  SELECT report_week, NULL, market_rank, market_name, call_sign, affiliation, owner, NULL, NULL, 0.0, NULL, NULL,
    0.0, NULL, NULL, NULL, 0.0, NULL, 0.0, NULL, NULL,
    NULL, NULL, NULL, NULL, 0, NULL, 0.0, mkt_type, sta_type,
    0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
    0.0, 0.0, 0.0
  FROM silent
)
SELECT * FROM report
