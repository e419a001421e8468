-- isci_rotation: DuckDB statement of the query's result over the stored tables.
SELECT Product, AirISCI, any_value(Designation) AS designation,
       CAST(count(DISTINCT (Station, AirDate, AirTime)) AS BIGINT) AS spots, CAST(count(DISTINCT Station) AS BIGINT) AS stations
FROM enriched GROUP BY Product, AirISCI
