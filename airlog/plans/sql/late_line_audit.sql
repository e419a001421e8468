-- late_line_audit: DuckDB statement of the query's result over the stored tables.
WITH
unified AS (
  SELECT a.file_id,
    CASE WHEN list_contains(u.present, 'Agency') THEN a.agency ELSE '' END AS Agency,
    CASE WHEN list_contains(u.present, 'Advertiser') THEN a.advertiser ELSE '' END AS Advertiser,
    CASE WHEN list_contains(u.present, 'Product') THEN a.product ELSE '' END AS Product,
    CASE WHEN list_contains(u.present, 'Estimate') THEN a.estimate ELSE '' END AS Estimate,
    CASE WHEN list_contains(u.present, 'MarketCode') THEN a.market_code ELSE '' END AS MarketCode,
    CASE WHEN list_contains(u.present, 'MktRank') THEN a.market_rank ELSE '' END AS MktRank,
    CASE WHEN list_contains(u.present, 'Market') THEN a.market ELSE '' END AS Market,
    CASE WHEN list_contains(u.present, 'Network') THEN a.network ELSE '' END AS Network,
    CASE WHEN list_contains(u.present, 'Station') THEN a.station ELSE '' END AS Station,
    CASE WHEN list_contains(u.present, 'Medium') THEN a.media_type ELSE '' END AS Medium,
    CASE WHEN list_contains(u.present, 'WeekOf') THEN a.week_of ELSE '' END AS WeekOf,
    CASE WHEN list_contains(u.present, 'DemoOrder') THEN a.demo_type ELSE '' END AS DemoOrder,
    CASE WHEN list_contains(u.present, 'demo') THEN a.demographic ELSE '' END AS demo,
    CASE WHEN list_contains(u.present, 'BuyRotation') THEN a.buy_rotation ELSE '' END AS BuyRotation,
    CASE WHEN list_contains(u.present, 'BuyFm_To') THEN a.buy_time_period ELSE '' END AS BuyFm_To,
    CASE WHEN list_contains(u.present, 'BuyPgmName') THEN a.buy_program ELSE '' END AS BuyPgmName,
    CASE WHEN list_contains(u.present, 'LengthOfSpot') THEN a.spot_length ELSE '' END AS LengthOfSpot,
    CASE WHEN list_contains(u.present, 'BuyCommercial') THEN a.buy_isci ELSE '' END AS BuyCommercial,
    CASE WHEN list_contains(u.present, 'BuyDayPart') THEN a.buy_daypart ELSE '' END AS BuyDayPart,
    CASE WHEN list_contains(u.present, 'AirDate') THEN a.air_date ELSE '' END AS AirDate,
    CASE WHEN list_contains(u.present, 'AirDay') THEN a.air_day ELSE '' END AS AirDay,
    CASE WHEN list_contains(u.present, 'AirTime') THEN a.air_time ELSE '' END AS AirTime,
    CASE WHEN list_contains(u.present, 'DurationCml') THEN a.isci_length ELSE '' END AS DurationCml,
    CASE WHEN list_contains(u.present, 'AirISCI') THEN a.air_isci ELSE '' END AS AirISCI,
    CASE WHEN list_contains(u.present, 'ISCI_ADID_Title') THEN a.cmml_title ELSE '' END AS ISCI_ADID_Title,
    CASE WHEN list_contains(u.present, 'AirProgram') THEN a.aired_program ELSE '' END AS AirProgram,
    CASE WHEN list_contains(u.present, 'EstRatings') THEN a.est_ratings ELSE '' END AS EstRatings,
    CASE WHEN list_contains(u.present, 'ActRatings') THEN a.act_ratings ELSE '' END AS ActRatings,
    CASE WHEN list_contains(u.present, 'ActImpression') THEN a.act_impression ELSE '' END AS ActImpression,
    CASE WHEN list_contains(u.present, 'RtgSource') THEN a.rating_source ELSE '' END AS RtgSource,
    CASE WHEN list_contains(u.present, 'BuyCount') THEN a.buy_count ELSE '' END AS BuyCount,
    CASE WHEN list_contains(u.present, 'AirCount') THEN a.air_count ELSE '' END AS AirCount,
    CASE WHEN list_contains(u.present, 'AirDetectedEvent') THEN a.air_detected_event ELSE '' END AS AirDetectedEvent,
    '' AS ActRatingDisply,
    '' AS NationalMktCount,
    '' AS NationalMktMin,
    '' AS ActImpressionDisplay,
    '' AS ReportFlag
  FROM airing_feed a JOIN usable u ON a.file_id = u.file_id
  WHERE (CASE WHEN list_contains(u.present, 'Product') THEN a.product ELSE '' END)
        IN (SELECT product FROM products WHERE tracked)
),
d AS (SELECT u.file_id, CASE WHEN regexp_full_match(trim(u.AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(u.AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '%m/%d/%Y')::DATE END AS ad FROM unified u),
l AS (SELECT date_trunc('week', ad)::DATE AS week, d.file_id, f.modified_at >= (date_trunc('week', ad)::DATE + INTERVAL 8 DAY) AS late
      FROM d JOIN feed_files f ON f.file_id = d.file_id WHERE ad BETWEEN DATE '2025-12-29' AND DATE '2026-03-29')
SELECT week, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(count(DISTINCT file_id) FILTER (WHERE late) AS BIGINT) AS late_files FROM l GROUP BY week
