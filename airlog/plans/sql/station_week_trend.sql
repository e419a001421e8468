-- station_week_trend: DuckDB statement of the query's result over the stored tables.
WITH
weekly AS (
  SELECT * EXCLUDE (air_sec) FROM dated
  WHERE AirDate BETWEEN DATE '2026-01-05' AND DATE '2026-03-29' AND (air_sec IS NULL OR air_sec NOT BETWEEN 7200 AND 21599)
)
SELECT Station, date_trunc('week', AirDate)::DATE AS week,
       CAST(count(DISTINCT (Station, AirDate, AirTime, Product)) AS BIGINT) AS spots,
       sum(coalesce(CASE WHEN regexp_full_match(trim(ActRatings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(ActRatings, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS trp
FROM weekly GROUP BY ALL
