-- unmatched_daypart_audit: DuckDB statement of the query's result over the stored tables.
WITH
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
    coalesce(fr.daypart, '') AS Daypart, fr.rule_no AS _rule, l.air_sec AS _sec,
    CASE WHEN l.Group_Owners IS NULL THEN 'Unassigned' ELSE '' END AS TEST,
    CASE WHEN l.Group_Owners IS NULL THEN 'Unassigned' ELSE '' END || coalesce(l.Group_Owners, '') AS GroupOwners,
    CAST(trunc(coalesce(CASE WHEN regexp_full_match(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS BIGINT)::VARCHAR || '-' || coalesce(l.Market, '') AS Rk_Mkt,
    CASE WHEN l.AirISCI IS NULL THEN NULL ELSE substr(l.AirISCI, 12, 1) END AS Designation,
    coalesce(CASE WHEN regexp_full_match(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(l.AirCount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0) / 7 AS Avg_Day
  FROM labelled l LEFT JOIN first_rule fr ON fr.rid = l.rid
)
SELECT CASE WHEN _sec IS NULL THEN 'time' WHEN TimeZone IS NULL THEN 'zone' WHEN _rule IS NOT NULL THEN 'label' ELSE 'rule' END AS reason,
       CAST(count(*) AS BIGINT) AS lines
FROM enriched WHERE Daypart = '' GROUP BY 1
