-- daypart_rule_usage: DuckDB statement of the query's result over the stored tables.
WITH airings AS (
  SELECT row_number() OVER () AS id, Network, AirDay, air_sec, TimeZone FROM dated LEFT JOIN zone ON MarketCode = k
  WHERE AirDate BETWEEN DATE '2026-01-05' AND DATE '2026-03-29'
), fitting AS (
  SELECT id, rule_no, rule_no = min(rule_no) OVER (PARTITION BY id) AS first
  FROM airings JOIN rules ON ntwrk = Network AND tz = TimeZone AND dow = AirDay AND air_sec BETWEEN s AND e
)
SELECT d.rule_no, count(id) AS fits, count(id) FILTER (WHERE first) AS labels
FROM daypart_rules d LEFT JOIN fitting f ON d.rule_no = f.rule_no GROUP BY d.rule_no
