-- enriched_airings: DuckDB statement of the query's result over the stored tables.
SELECT * FROM enriched
