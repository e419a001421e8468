-- station_market_mismatch: DuckDB statement of the query's result over the stored tables.
WITH
sm AS (SELECT call_sign AS k, arg_min_null(market_name, line_no) AS market_name FROM station_master WHERE call_sign IS NOT NULL GROUP BY 1)
SELECT w.Station, w.Market, sm.market_name, CAST(count(*) AS BIGINT) AS lines
FROM weekly w JOIN sm ON w.Station = sm.k WHERE w.Market IS DISTINCT FROM sm.market_name GROUP BY ALL
