-- size_gate: DuckDB statement of the query's result over the stored tables.
WITH
x AS (SELECT 1)
SELECT file_id, file_name, size_bytes FROM feed_files WHERE size_bytes > 400
