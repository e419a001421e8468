-- Stages of the weekly job over the stored tables, as common tables of every statement.
WITH
header_map(vendor, conformed) AS (VALUES
    ('Agency', 'Agency'),
    ('Advertiser', 'Advertiser'),
    ('Product', 'Product'),
    ('Estimate', 'Estimate'),
    ('Market Code', 'MarketCode'),
    ('Market Rank', 'MktRank'),
    ('Market', 'Market'),
    ('Network', 'Network'),
    ('Station', 'Station'),
    ('Media Type', 'Medium'),
    ('Week Of', 'WeekOf'),
    ('Type of Demographic', 'DemoOrder'),
    ('Demographic', 'demo'),
    ('Buy Rotation', 'BuyRotation'),
    ('Buy Time Period', 'BuyFm_To'),
    ('Buy Prg Name', 'BuyPgmName'),
    ('Spot Length', 'LengthOfSpot'),
    ('ISCI in Buy', 'BuyCommercial'),
    ('Buy Dayprt', 'BuyDayPart'),
    ('Air Date', 'AirDate'),
    ('Air Day', 'AirDay'),
    ('Air Time', 'AirTime'),
    ('ISCI Length', 'DurationCml'),
    ('Air ISCI', 'AirISCI'),
    ('Cmml Title', 'ISCI_ADID_Title'),
    ('Aired Prg Name', 'AirProgram'),
    ('Est Ratings', 'EstRatings'),
    ('Act Ratings', 'ActRatings'),
    ('Act Impression', 'ActImpression'),
    ('Rtg Source', 'RtgSource'),
    ('Buy Count', 'BuyCount'),
    ('Air Count', 'AirCount'),
    ('Air Detected Event', 'AirDetectedEvent'),
    ('ActRatingDisply', 'ActRatingDisply'),
    ('NationalMktCount', 'NationalMktCount'),
    ('NationalMktMin', 'NationalMktMin'),
    ('ActImpressionDisplay', 'ActImpressionDisplay'),
    ('ReportFlag', 'ReportFlag'),
    ('MarketCode', 'MarketCode'),
    ('MktRank', 'MktRank'),
    ('Medium', 'Medium'),
    ('WeekOf', 'WeekOf'),
    ('DemoOrder', 'DemoOrder'),
    ('demo', 'demo'),
    ('BuyRotation', 'BuyRotation'),
    ('BuyFm_To', 'BuyFm_To'),
    ('BuyPgmName', 'BuyPgmName'),
    ('LengthOfSpot', 'LengthOfSpot'),
    ('BuyCommercial', 'BuyCommercial'),
    ('BuyDayPart', 'BuyDayPart'),
    ('AirDate', 'AirDate'),
    ('AirDay', 'AirDay'),
    ('AirTime', 'AirTime'),
    ('DurationCml', 'DurationCml'),
    ('AirISCI', 'AirISCI'),
    ('ISCI_ADID_Title', 'ISCI_ADID_Title'),
    ('AirProgram', 'AirProgram'),
    ('EstRatings', 'EstRatings'),
    ('ActRatings', 'ActRatings'),
    ('ActImpression', 'ActImpression'),
    ('RtgSource', 'RtgSource'),
    ('BuyCount', 'BuyCount'),
    ('AirCount', 'AirCount'),
    ('AirDetectedEvent', 'AirDetectedEvent'),
    ('BuyFm-To', 'BuyFm_To'),
    ('ISCI/ADID Title', 'ISCI_ADID_Title')
),
file_names AS (
  SELECT file_id, size_bytes, unnest(string_split(
           CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2) ELSE header_line END,
           chr(9))) AS raw_name
  FROM feed_files
),
file_profile AS (
  SELECT ff.file_id, ff.size_bytes,
         count(hm.conformed) AS n_conf, count(DISTINCT hm.conformed) AS n_distinct,
         coalesce(list(hm.conformed) FILTER (WHERE hm.conformed IS NOT NULL), []) AS present
  FROM feed_files ff
  LEFT JOIN file_names fn ON fn.file_id = ff.file_id
  LEFT JOIN header_map hm ON trim(fn.raw_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = hm.vendor
  GROUP BY ff.file_id, ff.size_bytes
),
usable AS (SELECT * FROM file_profile WHERE size_bytes > 400 AND n_conf = n_distinct),
unified AS (
  SELECT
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
owner AS (
  SELECT trim(ono_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS k, arg_min_null(trim(group_owner, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), line_no) AS Group_Owners
  FROM group_owners WHERE ono_station IS NOT NULL GROUP BY 1
),
rules AS (
  SELECT rule_no, trim(ntwrk, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS ntwrk, trim(time_zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS tz, trim(dow, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS dow,
         CASE WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(start_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS s, CASE WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(end_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS e, daypart
  FROM daypart_rules
),
dated AS (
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
    ReportFlag, CASE WHEN regexp_full_match(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(AirTime, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END AS air_sec
  FROM unified
),
weekly AS (
  SELECT * EXCLUDE (air_sec) FROM dated
  WHERE AirDate BETWEEN DATE '2026-02-02' AND DATE '2026-02-08' AND (air_sec IS NULL OR air_sec NOT BETWEEN 7200 AND 21599)
),
zone AS (
  SELECT trim(market_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS k, arg_min_null(trim(time_zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), line_no) AS TimeZone
  FROM markets WHERE market_code IS NOT NULL GROUP BY 1
),
wpart AS (
  SELECT trim(day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS k, arg_min_null(trim(weekbreak, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), line_no) AS Weekbreak, arg_min_null(trim(day_num, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), line_no) AS DayNum
  FROM week_parts WHERE day IS NOT NULL GROUP BY 1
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
pname AS (
  SELECT trim(product, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS k, arg_min_null(trim(translation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), line_no) AS Translation
  FROM products WHERE product IS NOT NULL GROUP BY 1
),
matched AS (
  SELECT e.AirTime, m.market_rank AS Rank, m.market_name AS Market, m.call_sign AS Station,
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
silent AS (
  SELECT * FROM station_master m WHERE NOT EXISTS (SELECT 1 FROM weekly w WHERE w.Station = m.call_sign)
),
report AS (
  SELECT AirTime, Rank, Market, Station, Affiliation, Owner, Agency, Product, ActRatings, DEMO, AirProgram,
    ActImpression, AirISCI, ISCI_ADID_Title, Daypart, DurationCml, AirDate, AirCount, RtgSource, WeekOf,
    Designation, AirDay, Translation, Weekbreak, DayNum, DemoOrder, 0.0 AS DAY_HH, MKT_Type, STA_Type,
    CASE WHEN DayNum = 1 THEN DurationCml ELSE 0.0 END AS M_F_length,
    0.0 AS AD25_54EST_RTG_, 0.0 AS HHEST_RTG_, 0.0 AS AD25_54EST_IMP, 0.0 AS HH_UE, 0.0 AS HHEST_IMP,
    0.0 AS AD25_54UE, 0.0 AS HHEST_RTG, 0.0 AS AD25_54EST_RTG, 0.0 AS HH_RTG_F, 0.0 AS AD25_54_RTG_F,
    ActImpression AS TIMP, DurationCml / 60 AS Length_in_Min, ActRatings AS TRP
  FROM matched
  UNION ALL
  SELECT NULL, market_rank, market_name, call_sign, affiliation, owner, NULL, NULL, 0.0, NULL, NULL,
    0.0, NULL, NULL, NULL, 0.0, NULL, 0.0, NULL, NULL,
    NULL, NULL, NULL, NULL, 0, NULL, 0.0, mkt_type, sta_type,
    0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
    0.0, 0.0, 0.0
  FROM silent
),
hdr AS (
  SELECT file_id, file_name, size_bytes, header_line,
    list_transform(string_split(CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2)
                                     ELSE header_line END, chr(9)), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS names
  FROM feed_files
),
hdr2 AS (
  SELECT *, list_filter(list_transform(names, lambda x: CASE WHEN x = 'Agency' THEN 'Agency' WHEN x = 'Advertiser' THEN 'Advertiser' WHEN x = 'Product' THEN 'Product' WHEN x = 'Estimate' THEN 'Estimate' WHEN x = 'Market Code' THEN 'MarketCode' WHEN x = 'Market Rank' THEN 'MktRank' WHEN x = 'Market' THEN 'Market' WHEN x = 'Network' THEN 'Network' WHEN x = 'Station' THEN 'Station' WHEN x = 'Media Type' THEN 'Medium' WHEN x = 'Week Of' THEN 'WeekOf' WHEN x = 'Type of Demographic' THEN 'DemoOrder' WHEN x = 'Demographic' THEN 'demo' WHEN x = 'Buy Rotation' THEN 'BuyRotation' WHEN x = 'Buy Time Period' THEN 'BuyFm_To' WHEN x = 'Buy Prg Name' THEN 'BuyPgmName' WHEN x = 'Spot Length' THEN 'LengthOfSpot' WHEN x = 'ISCI in Buy' THEN 'BuyCommercial' WHEN x = 'Buy Dayprt' THEN 'BuyDayPart' WHEN x = 'Air Date' THEN 'AirDate' WHEN x = 'Air Day' THEN 'AirDay' WHEN x = 'Air Time' THEN 'AirTime' WHEN x = 'ISCI Length' THEN 'DurationCml' WHEN x = 'Air ISCI' THEN 'AirISCI' WHEN x = 'Cmml Title' THEN 'ISCI_ADID_Title' WHEN x = 'Aired Prg Name' THEN 'AirProgram' WHEN x = 'Est Ratings' THEN 'EstRatings' WHEN x = 'Act Ratings' THEN 'ActRatings' WHEN x = 'Act Impression' THEN 'ActImpression' WHEN x = 'Rtg Source' THEN 'RtgSource' WHEN x = 'Buy Count' THEN 'BuyCount' WHEN x = 'Air Count' THEN 'AirCount' WHEN x = 'Air Detected Event' THEN 'AirDetectedEvent' WHEN x = 'ActRatingDisply' THEN 'ActRatingDisply' WHEN x = 'NationalMktCount' THEN 'NationalMktCount' WHEN x = 'NationalMktMin' THEN 'NationalMktMin' WHEN x = 'ActImpressionDisplay' THEN 'ActImpressionDisplay' WHEN x = 'ReportFlag' THEN 'ReportFlag' WHEN x = 'MarketCode' THEN 'MarketCode' WHEN x = 'MktRank' THEN 'MktRank' WHEN x = 'Medium' THEN 'Medium' WHEN x = 'WeekOf' THEN 'WeekOf' WHEN x = 'DemoOrder' THEN 'DemoOrder' WHEN x = 'demo' THEN 'demo' WHEN x = 'BuyRotation' THEN 'BuyRotation' WHEN x = 'BuyFm_To' THEN 'BuyFm_To' WHEN x = 'BuyPgmName' THEN 'BuyPgmName' WHEN x = 'LengthOfSpot' THEN 'LengthOfSpot' WHEN x = 'BuyCommercial' THEN 'BuyCommercial' WHEN x = 'BuyDayPart' THEN 'BuyDayPart' WHEN x = 'AirDate' THEN 'AirDate' WHEN x = 'AirDay' THEN 'AirDay' WHEN x = 'AirTime' THEN 'AirTime' WHEN x = 'DurationCml' THEN 'DurationCml' WHEN x = 'AirISCI' THEN 'AirISCI' WHEN x = 'ISCI_ADID_Title' THEN 'ISCI_ADID_Title' WHEN x = 'AirProgram' THEN 'AirProgram' WHEN x = 'EstRatings' THEN 'EstRatings' WHEN x = 'ActRatings' THEN 'ActRatings' WHEN x = 'ActImpression' THEN 'ActImpression' WHEN x = 'RtgSource' THEN 'RtgSource' WHEN x = 'BuyCount' THEN 'BuyCount' WHEN x = 'AirCount' THEN 'AirCount' WHEN x = 'AirDetectedEvent' THEN 'AirDetectedEvent' WHEN x = 'BuyFm-To' THEN 'BuyFm_To' WHEN x = 'ISCI/ADID Title' THEN 'ISCI_ADID_Title' END), lambda x: x IS NOT NULL) AS conf
  FROM hdr
),
prof AS (
  SELECT *, len(conf) > len(list_distinct(conf)) AS collision FROM hdr2
)
