-- time_zone_daypart_counts: DuckDB statement of the query's result over the stored tables.
SELECT TimeZone, Daypart, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (Station, AirDate, AirTime, Product)) AS BIGINT) AS spots
FROM enriched GROUP BY ALL
