-- missing_lookup_audit: DuckDB statement of the query's result over the stored tables.
WITH
pairs AS (
  SELECT 'markets' AS lookup, MarketCode AS key FROM weekly WHERE MarketCode IS NULL OR MarketCode NOT IN (SELECT trim(market_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) FROM markets WHERE market_code IS NOT NULL)
  UNION ALL SELECT 'group_owners', Station FROM weekly WHERE Station IS NULL OR Station NOT IN (SELECT trim(ono_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) FROM group_owners WHERE ono_station IS NOT NULL)
  UNION ALL SELECT 'week_parts', AirDay FROM weekly WHERE AirDay IS NULL OR AirDay NOT IN (SELECT trim(day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) FROM week_parts WHERE day IS NOT NULL)
  UNION ALL SELECT 'products', Product FROM weekly WHERE Product IS NULL OR Product NOT IN (SELECT trim(product, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) FROM products WHERE product IS NOT NULL)
  UNION ALL SELECT 'station_master', Station FROM weekly WHERE Station IS NULL OR Station NOT IN (SELECT call_sign FROM station_master WHERE call_sign IS NOT NULL)
)
SELECT lookup, key, CAST(count(*) AS BIGINT) AS lines FROM pairs GROUP BY ALL
