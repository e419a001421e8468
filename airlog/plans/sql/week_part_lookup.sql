-- week_part_lookup: DuckDB statement of the query's result over the stored tables.
SELECT w.AirDay, p.Weekbreak, p.DayNum AS day_text,
  coalesce(CASE WHEN regexp_full_match(p.DayNum, '[+-]?[0-9]+') THEN TRY_CAST(p.DayNum AS BIGINT) END, 0) AS DayNum,
  CAST(count(*) AS BIGINT) AS lines
FROM weekly w LEFT JOIN wpart p ON w.AirDay = p.k GROUP BY ALL
