-- demo_coverage_audit: DuckDB statement of the query's result over the stored tables.
WITH
s AS (SELECT Product, Station, AirDate, AirTime, bool_or(coalesce(trim(demo, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = 'HH', false)) AS hh,
               count(DISTINCT demo) AS demos FROM weekly GROUP BY Station, AirDate, AirTime, Product)
SELECT Product, CAST(count(*) AS BIGINT) AS spots, CAST(count(*) FILTER (WHERE NOT hh) AS BIGINT) AS without_hh,
       CAST(max(demos) AS BIGINT) AS max_demos FROM s GROUP BY Product
