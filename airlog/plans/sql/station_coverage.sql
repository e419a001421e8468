-- station_coverage: DuckDB statement of the query's result over the stored tables.
SELECT m.line_no, m.call_sign, CAST(count(w.Station) AS BIGINT) AS lines
FROM station_master m LEFT JOIN weekly w ON w.Station = m.call_sign GROUP BY m.line_no, m.call_sign
