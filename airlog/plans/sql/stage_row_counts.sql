-- stage_row_counts: DuckDB statement of the query's result over the stored tables.
WITH
conf_all AS (
  SELECT CASE WHEN list_contains(coalesce(u.present, []), 'Agency') THEN a.agency ELSE '' END AS Agency,
    CASE WHEN list_contains(coalesce(u.present, []), 'Advertiser') THEN a.advertiser ELSE '' END AS Advertiser,
    CASE WHEN list_contains(coalesce(u.present, []), 'Product') THEN a.product ELSE '' END AS Product,
    CASE WHEN list_contains(coalesce(u.present, []), 'Estimate') THEN a.estimate ELSE '' END AS Estimate,
    CASE WHEN list_contains(coalesce(u.present, []), 'MarketCode') THEN a.market_code ELSE '' END AS MarketCode,
    CASE WHEN list_contains(coalesce(u.present, []), 'MktRank') THEN a.market_rank ELSE '' END AS MktRank,
    CASE WHEN list_contains(coalesce(u.present, []), 'Market') THEN a.market ELSE '' END AS Market,
    CASE WHEN list_contains(coalesce(u.present, []), 'Network') THEN a.network ELSE '' END AS Network,
    CASE WHEN list_contains(coalesce(u.present, []), 'Station') THEN a.station ELSE '' END AS Station,
    CASE WHEN list_contains(coalesce(u.present, []), 'Medium') THEN a.media_type ELSE '' END AS Medium,
    CASE WHEN list_contains(coalesce(u.present, []), 'WeekOf') THEN a.week_of ELSE '' END AS WeekOf,
    CASE WHEN list_contains(coalesce(u.present, []), 'DemoOrder') THEN a.demo_type ELSE '' END AS DemoOrder,
    CASE WHEN list_contains(coalesce(u.present, []), 'demo') THEN a.demographic ELSE '' END AS demo,
    CASE WHEN list_contains(coalesce(u.present, []), 'BuyRotation') THEN a.buy_rotation ELSE '' END AS BuyRotation,
    CASE WHEN list_contains(coalesce(u.present, []), 'BuyFm_To') THEN a.buy_time_period ELSE '' END AS BuyFm_To,
    CASE WHEN list_contains(coalesce(u.present, []), 'BuyPgmName') THEN a.buy_program ELSE '' END AS BuyPgmName,
    CASE WHEN list_contains(coalesce(u.present, []), 'LengthOfSpot') THEN a.spot_length ELSE '' END AS LengthOfSpot,
    CASE WHEN list_contains(coalesce(u.present, []), 'BuyCommercial') THEN a.buy_isci ELSE '' END AS BuyCommercial,
    CASE WHEN list_contains(coalesce(u.present, []), 'BuyDayPart') THEN a.buy_daypart ELSE '' END AS BuyDayPart,
    CASE WHEN list_contains(coalesce(u.present, []), 'AirDate') THEN a.air_date ELSE '' END AS AirDate,
    CASE WHEN list_contains(coalesce(u.present, []), 'AirDay') THEN a.air_day ELSE '' END AS AirDay,
    CASE WHEN list_contains(coalesce(u.present, []), 'AirTime') THEN a.air_time ELSE '' END AS AirTime,
    CASE WHEN list_contains(coalesce(u.present, []), 'DurationCml') THEN a.isci_length ELSE '' END AS DurationCml,
    CASE WHEN list_contains(coalesce(u.present, []), 'AirISCI') THEN a.air_isci ELSE '' END AS AirISCI,
    CASE WHEN list_contains(coalesce(u.present, []), 'ISCI_ADID_Title') THEN a.cmml_title ELSE '' END AS ISCI_ADID_Title,
    CASE WHEN list_contains(coalesce(u.present, []), 'AirProgram') THEN a.aired_program ELSE '' END AS AirProgram,
    CASE WHEN list_contains(coalesce(u.present, []), 'EstRatings') THEN a.est_ratings ELSE '' END AS EstRatings,
    CASE WHEN list_contains(coalesce(u.present, []), 'ActRatings') THEN a.act_ratings ELSE '' END AS ActRatings,
    CASE WHEN list_contains(coalesce(u.present, []), 'ActImpression') THEN a.act_impression ELSE '' END AS ActImpression,
    CASE WHEN list_contains(coalesce(u.present, []), 'RtgSource') THEN a.rating_source ELSE '' END AS RtgSource,
    CASE WHEN list_contains(coalesce(u.present, []), 'BuyCount') THEN a.buy_count ELSE '' END AS BuyCount,
    CASE WHEN list_contains(coalesce(u.present, []), 'AirCount') THEN a.air_count ELSE '' END AS AirCount,
    CASE WHEN list_contains(coalesce(u.present, []), 'AirDetectedEvent') THEN a.air_detected_event ELSE '' END AS AirDetectedEvent,
    '' AS ActRatingDisply,
    '' AS NationalMktCount,
    '' AS NationalMktMin,
    '' AS ActImpressionDisplay,
    '' AS ReportFlag, u.file_id IS NOT NULL AS usable
  FROM airing_feed a LEFT JOIN usable u ON a.file_id = u.file_id
),
flags AS (
  SELECT usable, usable AND Product IN (SELECT product FROM products WHERE tracked) AS tracked,
         CASE WHEN regexp_full_match(trim(AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '%m/%d/%Y')::DATE END AS d, CASE WHEN regexp_full_match(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS s FROM conf_all
)
SELECT 'feed' AS stage, CAST(count(*) AS BIGINT) AS rows FROM flags
UNION ALL SELECT 'usable', CAST(count(*) FILTER (WHERE usable) AS BIGINT) FROM flags
UNION ALL SELECT 'tracked', CAST(count(*) FILTER (WHERE tracked) AS BIGINT) FROM flags
UNION ALL SELECT 'window', CAST(count(*) FILTER (WHERE tracked AND d BETWEEN DATE '2026-02-02' AND DATE '2026-02-08') AS BIGINT) FROM flags
UNION ALL SELECT 'weekly', CAST(count(*) FILTER (WHERE tracked AND d BETWEEN DATE '2026-02-02' AND DATE '2026-02-08'
                                            AND (s IS NULL OR s NOT BETWEEN 7200 AND 21599)) AS BIGINT) FROM flags
UNION ALL SELECT 'report', CAST(count(*) AS BIGINT) FROM report
UNION ALL SELECT 'placeholder', CAST(count(*) FILTER (WHERE Product IS NULL) AS BIGINT) FROM report
