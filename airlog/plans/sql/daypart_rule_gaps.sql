-- daypart_rule_gaps: DuckDB statement of the query's result over the stored tables.
WITH loaded AS (@daypart_rule_load@),
keys AS (SELECT DISTINCT ntwrk, time_zone, dow FROM loaded WHERE ntwrk IS NOT NULL AND time_zone IS NOT NULL AND dow IS NOT NULL),
free AS (
  SELECT k.*, sec, sec - row_number() OVER (PARTITION BY k.ntwrk, k.time_zone, k.dow ORDER BY sec) AS run
  FROM keys k CROSS JOIN range(86400) AS seconds(sec)
  WHERE NOT EXISTS (SELECT 1 FROM loaded r WHERE r.usable AND r.ntwrk = k.ntwrk AND r.time_zone = k.time_zone AND r.dow = k.dow AND sec BETWEEN start_sec AND end_sec)
)
SELECT ntwrk, time_zone, dow, min(sec) AS from_sec, max(sec) AS to_sec FROM free GROUP BY ntwrk, time_zone, dow, run
