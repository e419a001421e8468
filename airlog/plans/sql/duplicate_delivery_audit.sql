-- duplicate_delivery_audit: DuckDB statement of the query's result over the stored tables.
WITH
ul AS (SELECT a.*, f.modified_at FROM airing_feed a JOIN usable u ON a.file_id = u.file_id JOIN feed_files f ON f.file_id = a.file_id),
per AS (SELECT file_id, modified_at, agency, advertiser, product, estimate, market_code, market_rank, market, network, station, media_type, week_of, demo_type, demographic, buy_rotation, buy_time_period, buy_program, spot_length, buy_isci, buy_daypart, air_date, air_day, air_time, isci_length, air_isci, cmml_title, aired_program, est_ratings, act_ratings, act_impression, rating_source, buy_count, air_count, air_detected_event, count(*) AS n FROM ul GROUP BY ALL),
flag AS (SELECT *, (modified_at, file_id) > min((modified_at, file_id)) OVER (PARTITION BY agency, advertiser, product, estimate, market_code, market_rank, market, network, station, media_type, week_of, demo_type, demographic, buy_rotation, buy_time_period, buy_program, spot_length, buy_isci, buy_daypart, air_date, air_day, air_time, isci_length, air_isci, cmml_title, aired_program, est_ratings, act_ratings, act_impression, rating_source, buy_count, air_count, air_detected_event) AS later FROM per)
SELECT file_id, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n) - count(*) AS BIGINT) AS in_file,
       CAST(sum(CASE WHEN later THEN n ELSE 0 END) AS BIGINT) AS earlier FROM flag GROUP BY file_id
