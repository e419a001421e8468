-- market_coverage: DuckDB statement of the query's result over the stored tables.
WITH
listed AS (SELECT DISTINCT market_name, call_sign FROM station_master),
sp AS (SELECT DISTINCT Station, AirDate, AirTime, Product FROM enriched)
SELECT l.market_name, CAST(count(DISTINCT l.call_sign) AS BIGINT) AS listed,
  CAST(count(DISTINCT l.call_sign) FILTER (WHERE l.call_sign IN (SELECT Station FROM sp WHERE Station IS NOT NULL)) AS BIGINT) AS airing,
  CAST((SELECT count(DISTINCT (s.Station, s.AirDate, s.AirTime, s.Product)) FROM sp s JOIN listed l2 ON s.Station = l2.call_sign
        WHERE l2.market_name IS NOT DISTINCT FROM l.market_name) AS BIGINT) AS spots
FROM listed l GROUP BY l.market_name
