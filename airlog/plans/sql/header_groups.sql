-- header_groups: DuckDB statement of the query's result over the stored tables.
SELECT header_line, count(*) AS files, sum(size_bytes) AS bytes, min(file_id) AS first_file, NOT bool_or(collision) AS readable
FROM prof WHERE header_line IS NOT NULL GROUP BY header_line
