-- feed_manifest: DuckDB statement of the query's result over the stored tables.
WITH
x AS (SELECT 1)
SELECT file_name, size_bytes, modified_at FROM feed_files WHERE file_name GLOB 'S_All_6_*.txt'
