-- weekly_report_files: DuckDB statement of the query's result over the stored tables.
SELECT 'station_report_' || strftime(report_week, '%m.%d') || '-' || strftime(report_week + INTERVAL 6 DAY, '%d') || '.csv' AS file_name,
       report_week, count(*) AS rows, count(DISTINCT coalesce('=' || Station, '')) AS stations, sum(TRP) AS trp
FROM (@report_backfill@) GROUP BY report_week
