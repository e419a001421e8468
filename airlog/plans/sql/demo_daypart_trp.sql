-- demo_daypart_trp: DuckDB statement of the query's result over the stored tables.
SELECT DEMO, Daypart, CAST(count(*) AS BIGINT) AS rows, sum(TRP) AS trp, sum(TIMP) AS impressions
FROM report WHERE Product IS NOT NULL GROUP BY ALL
