-- designation_summary: DuckDB statement of the query's result over the stored tables.
WITH
rows AS (SELECT * EXCLUDE (Designation), CASE WHEN Designation IS NULL OR Designation = '' THEN '(none)' ELSE Designation END AS designation FROM report ),
per_spot AS (
  SELECT Rank, Market, Station, Affiliation, designation, AirDate, AirTime, Product, max(CASE WHEN Product IS NOT NULL THEN Length_in_Min END) AS m, sum(TRP) AS t,
         max(CASE WHEN Product IS NOT NULL THEN 1 ELSE 0 END) AS is_spot
  FROM rows GROUP BY ALL
)
SELECT Rank, Market, Station, Affiliation, designation, CAST(sum(is_spot) AS BIGINT) AS aired, coalesce(sum(m), 0) AS minutes, coalesce(sum(t), 0) AS trp
FROM per_spot GROUP BY ALL
