-- time_zone_lookup: DuckDB statement of the query's result over the stored tables.
WITH
win AS (SELECT * FROM dated WHERE AirDate BETWEEN DATE '2026-02-02' AND DATE '2026-02-08'),
rawz AS (SELECT market_code AS k, arg_min_null(time_zone, line_no) AS z FROM markets WHERE market_code IS NOT NULL GROUP BY 1)
SELECT w.MarketCode, r.z AS raw_zone, t.TimeZone AS trimmed_zone, CAST(count(*) AS BIGINT) AS lines
FROM win w LEFT JOIN rawz r ON w.MarketCode = r.k LEFT JOIN zone t ON w.MarketCode = t.k GROUP BY ALL
