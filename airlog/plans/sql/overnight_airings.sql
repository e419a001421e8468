-- overnight_airings: DuckDB statement of the query's result over the stored tables.
SELECT Station, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT (AirDate, AirTime, Product)) AS BIGINT) AS spots
FROM dated WHERE AirDate BETWEEN DATE '2026-02-02' AND DATE '2026-02-08' AND air_sec BETWEEN 7200 AND 21599
GROUP BY Station
