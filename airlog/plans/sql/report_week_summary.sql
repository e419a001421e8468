-- report_week_summary: DuckDB statement of the query's result over the stored tables.
WITH stations AS (
  SELECT report_week, Station, count(DISTINCT CASE WHEN Product IS NOT NULL THEN {'d': AirDate, 't': AirTime, 'p': Product} END) AS aired, sum(TRP) AS trp
  FROM (@report_backfill@) GROUP BY report_week, Station
)
SELECT report_week, count(*) AS listed, count(*) FILTER (WHERE aired = 0) AS silent, CAST(sum(aired) AS BIGINT) AS aired, sum(trp) AS trp
FROM stations GROUP BY report_week
