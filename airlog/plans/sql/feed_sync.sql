-- feed_sync: DuckDB statement of the query's result over the stored tables.
WITH
latest AS (
  SELECT f.*, CAST(epoch(m.t) - epoch(f.modified_at) AS BIGINT) AS age_seconds
  FROM feed_files f, (SELECT max(modified_at) AS t FROM feed_files) m
  WHERE f.modified_at >= m.t - INTERVAL 86400 SECOND
),
dl AS (
  SELECT file_id, sum(CASE WHEN coalesce(trim(agency, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(advertiser, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(product, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(estimate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(market_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(market_rank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(market, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(network, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(media_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(week_of, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(demo_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(demographic, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(buy_rotation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(buy_time_period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(buy_program, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(spot_length, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(buy_isci, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(buy_daypart, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(air_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(air_day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(air_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(isci_length, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(air_isci, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(cmml_title, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(aired_program, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(est_ratings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(act_ratings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(act_impression, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(rating_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(buy_count, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(air_count, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' AND coalesce(trim(air_detected_event, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '') = '' THEN 0 ELSE 1 END) AS n FROM airing_feed GROUP BY file_id
)
SELECT f.file_name, f.size_bytes, f.modified_at,
       CASE WHEN l.file_name IS NULL THEN 'missing' ELSE 'changed' END AS reason,
       f.size_bytes <= 500 AND coalesce(dl.n, 0) <= 1 AS stub
FROM latest f LEFT JOIN local_files l ON l.file_name = f.file_name LEFT JOIN dl ON dl.file_id = f.file_id
WHERE l.file_name IS NULL OR l.size_bytes <> f.size_bytes
