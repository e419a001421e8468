-- product_name_lookup: DuckDB statement of the query's result over the stored tables.
SELECT r.Product, r.Translation, CAST(count(*) AS BIGINT) AS rows FROM report r GROUP BY ALL
