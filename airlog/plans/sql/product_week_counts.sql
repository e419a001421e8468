-- product_week_counts: DuckDB statement of the query's result over the stored tables.
WITH
d AS (SELECT *, CASE WHEN regexp_full_match(trim(AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '%m/%d/%Y')::DATE END AS ad FROM unified)
SELECT Product, date_trunc('week', ad)::DATE AS week, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (Station, ad, AirTime)) AS BIGINT) AS spots, CAST(count(DISTINCT Station) AS BIGINT) AS stations
FROM d WHERE ad IS NOT NULL GROUP BY ALL
