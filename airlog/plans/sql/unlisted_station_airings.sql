-- unlisted_station_airings: DuckDB statement of the query's result over the stored tables.
SELECT Station, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT (AirDate, AirTime, Product)) AS BIGINT) AS spots,
       CAST(count(DISTINCT MarketCode) AS BIGINT) AS markets, sum(coalesce(ActRatings, 0)) AS trp
FROM enriched e WHERE NOT EXISTS (SELECT 1 FROM station_master m WHERE m.call_sign = e.Station)
GROUP BY Station
