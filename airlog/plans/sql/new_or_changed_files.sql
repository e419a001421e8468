-- new_or_changed_files: DuckDB statement of the query's result over the stored tables.
WITH
x AS (SELECT 1)
SELECT f.file_name, f.size_bytes, l.size_bytes AS local_size
FROM feed_files f LEFT JOIN local_files l ON l.file_name = f.file_name
WHERE l.file_name IS NULL OR l.size_bytes <> f.size_bytes
