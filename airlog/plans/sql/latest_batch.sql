-- latest_batch: DuckDB statement of the query's result over the stored tables.
WITH
latest AS (
  SELECT f.*, CAST(epoch(m.t) - epoch(f.modified_at) AS BIGINT) AS age_seconds
  FROM feed_files f, (SELECT max(modified_at) AS t FROM feed_files) m
  WHERE f.modified_at >= m.t - INTERVAL 86400 SECOND
)
SELECT file_name, modified_at, age_seconds FROM latest
