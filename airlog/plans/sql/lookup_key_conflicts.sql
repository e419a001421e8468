-- lookup_key_conflicts: DuckDB statement of the query's result over the stored tables.
WITH
x AS (SELECT 1)
SELECT 'markets' AS lookup, trim(market_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS key, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS winner,
       count(DISTINCT (trim(time_zone, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), 0)) > 1 AS differ
FROM markets WHERE market_code IS NOT NULL GROUP BY trim(market_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) HAVING count(*) >= 2
UNION ALL
SELECT 'group_owners' AS lookup, trim(ono_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS key, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS winner,
       count(DISTINCT (trim(group_owner, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), 0)) > 1 AS differ
FROM group_owners WHERE ono_station IS NOT NULL GROUP BY trim(ono_station, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) HAVING count(*) >= 2
UNION ALL
SELECT 'week_parts' AS lookup, trim(day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS key, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS winner,
       count(DISTINCT (trim(weekbreak, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), trim(day_num, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), 0)) > 1 AS differ
FROM week_parts WHERE day IS NOT NULL GROUP BY trim(day, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) HAVING count(*) >= 2
UNION ALL
SELECT 'products' AS lookup, trim(product, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS key, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS winner,
       count(DISTINCT (trim(translation, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), 0)) > 1 AS differ
FROM products WHERE product IS NOT NULL GROUP BY trim(product, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) HAVING count(*) >= 2
