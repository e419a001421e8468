-- redelivery_dedup: DuckDB statement of the query's result over the stored tables.
WITH
ul AS (SELECT a.file_id, to_json(list_value(a.agency, a.advertiser, a.product, a.estimate, a.market_code, a.market_rank, a.market, a.network, a.station, a.media_type, a.week_of, a.demo_type, a.demographic, a.buy_rotation, a.buy_time_period, a.buy_program, a.spot_length, a.buy_isci, a.buy_daypart, a.air_date, a.air_day, a.air_time, a.isci_length, a.air_isci, a.cmml_title, a.aired_program, a.est_ratings, a.act_ratings, a.act_impression, a.rating_source, a.buy_count, a.air_count, a.air_detected_event)) AS line FROM airing_feed a JOIN usable u ON a.file_id = u.file_id),
sig AS (SELECT file_id, count(*) AS lines, list(line ORDER BY line) AS lines_sorted FROM ul GROUP BY file_id),
ranked AS (
  SELECT s.file_id, f.file_name, s.lines, f.modified_at,
         min((f.modified_at, s.file_id)) OVER (PARTITION BY s.lines_sorted) AS first
  FROM sig s JOIN feed_files f ON f.file_id = s.file_id
)
SELECT file_id, file_name, first[2] AS original, CAST(lines AS BIGINT) AS lines
FROM ranked WHERE (modified_at, file_id) > first
