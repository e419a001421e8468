-- run_reconciliation: DuckDB statement of the query's result over the stored tables.
WITH
earlier AS (
  WITH listed AS (SELECT * FROM feed_files WHERE modified_at < TIMESTAMP '2026-02-11 00:00:00'),
  feed_files AS (SELECT * FROM listed)
  SELECT Product, count(*) AS c FROM (@weekly_station_report@) GROUP BY Product
),
later AS (SELECT Product, count(*) AS c FROM report GROUP BY Product)
SELECT coalesce(o.Product, n.Product) AS product, CAST(coalesce(o.c, 0) AS BIGINT) AS old_rows,
       CAST(coalesce(n.c, 0) AS BIGINT) AS new_rows, CAST(coalesce(n.c, 0) - coalesce(o.c, 0) AS BIGINT) AS delta
FROM earlier o FULL OUTER JOIN later n ON o.Product IS NOT DISTINCT FROM n.Product
