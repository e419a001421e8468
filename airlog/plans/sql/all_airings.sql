-- all_airings: DuckDB statement of the query's result over the stored tables.
WITH
win AS (
  SELECT Agency,
    Advertiser,
    Product,
    Estimate,
    MarketCode,
    MktRank,
    Market,
    Network,
    Station,
    Medium,
    WeekOf,
    DemoOrder,
    demo,
    BuyRotation,
    BuyFm_To,
    BuyPgmName,
    LengthOfSpot,
    BuyCommercial,
    BuyDayPart,
    CASE WHEN regexp_full_match(trim(AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '%m/%d/%Y')::DATE END AS AirDate,
    AirDay,
    AirTime,
    DurationCml,
    AirISCI,
    ISCI_ADID_Title,
    AirProgram,
    EstRatings,
    ActRatings,
    ActImpression,
    RtgSource,
    BuyCount,
    AirCount,
    AirDetectedEvent,
    ActRatingDisply,
    NationalMktCount,
    NationalMktMin,
    ActImpressionDisplay,
    ReportFlag FROM unified
),
win2 AS (SELECT * FROM win WHERE AirDate BETWEEN DATE '2026-02-02' AND DATE '2026-02-08'),
rawz AS (SELECT market_code AS k, arg_min_null(time_zone, line_no) AS TimeZone FROM markets WHERE market_code IS NOT NULL GROUP BY 1),
owner AS (SELECT trim(ono_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS k, arg_min_null(trim(group_owner, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), line_no) AS Group_Owners FROM group_owners WHERE ono_station IS NOT NULL GROUP BY 1),
lab AS (
  SELECT row_number() OVER () AS rid, w.*, o.Group_Owners, z.TimeZone, CASE WHEN regexp_full_match(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(w.AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS air_sec
  FROM win2 w LEFT JOIN owner o ON w.Station = o.k LEFT JOIN rawz z ON w.MarketCode = z.k
),
fr AS (
  SELECT l.rid, arg_min_null(r.daypart, r.rule_no) AS daypart
  FROM lab l JOIN rules r ON r.ntwrk = l.Network AND r.tz = l.TimeZone AND r.dow = l.AirDay AND l.air_sec BETWEEN r.s AND r.e
  GROUP BY l.rid
),
allair AS (
  SELECT l.Agency, l.Advertiser, l.Product, l.Estimate, l.MarketCode, CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS MktRank, l.Market, l.Network, l.Station, l.Medium, l.WeekOf, l.DemoOrder, l.demo, l.BuyRotation, l.BuyFm_To, l.BuyPgmName, l.LengthOfSpot, l.BuyCommercial, l.BuyDayPart, l.AirDate, l.AirDay, l.AirTime, CASE WHEN regexp_full_match(trim(l.DurationCml, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.DurationCml, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS DurationCml, l.AirISCI, l.ISCI_ADID_Title, l.AirProgram, l.EstRatings, CASE WHEN regexp_full_match(trim(l.ActRatings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.ActRatings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS ActRatings, CASE WHEN regexp_full_match(trim(l.ActImpression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.ActImpression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS ActImpression, l.RtgSource, l.BuyCount, CASE WHEN regexp_full_match(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END AS AirCount, l.AirDetectedEvent, l.ActRatingDisply, l.NationalMktCount, l.NationalMktMin, l.ActImpressionDisplay, l.ReportFlag,
    l.Group_Owners, l.TimeZone, coalesce(fr.daypart, '') AS Daypart,
    CASE WHEN l.Group_Owners IS NULL THEN 'Unassigned' ELSE '' END AS TEST,
    CASE WHEN l.Group_Owners IS NULL THEN 'Unassigned' ELSE '' END || coalesce(l.Group_Owners, '') AS GroupOwners,
    coalesce(CASE WHEN regexp_full_match(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0) / 7 AS Avg_Day,
    coalesce(l.Market, '') || ' ' || CAST(trunc(coalesce(CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS BIGINT)::VARCHAR AS Mkt_Rk,
    '00' || CAST(trunc(coalesce(CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS BIGINT)::VARCHAR AS MktRank00,
    right('00' || CAST(trunc(coalesce(CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS BIGINT)::VARCHAR, 3) AS MktRankRight,
    right('00' || CAST(trunc(coalesce(CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS BIGINT)::VARCHAR, 3) || ' -' || coalesce(l.Market, '') AS Rk_Mkt
  FROM lab l LEFT JOIN fr ON fr.rid = l.rid
)
SELECT * FROM allair
