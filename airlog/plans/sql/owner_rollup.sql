-- owner_rollup: DuckDB statement of the query's result over the stored tables.
WITH
per_spot AS (
  SELECT Owner, Station, AirDate, AirTime, Product, max(CASE WHEN Product IS NOT NULL THEN Length_in_Min END) AS m,
         max(CASE WHEN Product IS NOT NULL THEN 1 ELSE 0 END) AS is_spot FROM report GROUP BY ALL),
agg AS (SELECT Owner, CAST(sum(is_spot) AS BIGINT) AS aired, coalesce(sum(m), 0) AS minutes FROM per_spot GROUP BY Owner),
base AS (SELECT Owner, CAST(count(DISTINCT Station) AS BIGINT) AS stations, sum(TRP) AS trp FROM report GROUP BY Owner)
SELECT b.Owner, b.stations, a.aired, a.minutes, b.trp FROM base b JOIN agg a ON a.Owner IS NOT DISTINCT FROM b.Owner
