-- silent_stations: DuckDB statement of the query's result over the stored tables.
SELECT line_no, call_sign, market_name, owner, sta_type FROM station_master m
WHERE NOT EXISTS (SELECT 1 FROM weekly w WHERE w.Station = m.call_sign)
