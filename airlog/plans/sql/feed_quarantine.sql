-- feed_quarantine: DuckDB statement of the query's result over the stored tables.
WITH
ul AS (SELECT a.* FROM airing_feed a JOIN usable u ON a.file_id = u.file_id),
r AS (
  SELECT *, CASE
    WHEN CASE WHEN regexp_full_match(trim(air_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(air_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '%m/%d/%Y')::DATE END IS NULL THEN 'date'
    WHEN coalesce(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') <> '' AND CASE WHEN regexp_full_match(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?') THEN CAST(regexp_extract(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:([0-5]?[0-9]))?$', 4), '') AS BIGINT), 0) WHEN regexp_full_match(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]') THEN (CAST(regexp_extract(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 1) AS BIGINT) % 12 + CASE WHEN upper(regexp_extract(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 4)) = 'P' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 2) AS BIGINT) * 60 + CAST(regexp_extract(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '^(0?[1-9]|1[0-2]):([0-5]?[0-9]):([0-5]?[0-9])\s+([AaPp])[Mm]$', 3) AS BIGINT) END IS NULL THEN 'time'
    WHEN coalesce(trim(act_ratings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') <> '' AND CASE WHEN regexp_full_match(trim(act_ratings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(act_ratings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END IS NULL THEN 'rating'
    WHEN coalesce(trim(act_impression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') <> '' AND CASE WHEN regexp_full_match(trim(act_impression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(act_impression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END IS NULL THEN 'impression'
  END AS reason FROM ul
)
SELECT file_id, agency, advertiser, product, estimate, market_code, market_rank, market, network, station, media_type, week_of, demo_type, demographic, buy_rotation, buy_time_period, buy_program, spot_length, buy_isci, buy_daypart, air_date, air_day, air_time, isci_length, air_isci, cmml_title, aired_program, est_ratings, act_ratings, act_impression, rating_source, buy_count, air_count, air_detected_event, reason FROM r WHERE reason IS NOT NULL
