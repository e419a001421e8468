-- rejected_feed_files: DuckDB statement of the query's result over the stored tables.
SELECT file_id, file_name, CASE WHEN size_bytes = 0 THEN 'empty' WHEN size_bytes <= 400 THEN 'small' ELSE 'collision' END AS reason
FROM prof WHERE size_bytes <= 400 OR coalesce(collision, false)
