-- daypart_mix: DuckDB statement of the query's result over the stored tables.
WITH
spots AS (SELECT Station, AirDate, AirTime, Product, CASE WHEN min(Daypart) = max(Daypart) THEN min(Daypart) END AS daypart
            FROM report WHERE Product IS NOT NULL GROUP BY ALL),
per AS (SELECT Station, daypart, count(*) AS spots FROM spots GROUP BY ALL)
SELECT Station, daypart, CAST(spots AS BIGINT) AS spots, spots / sum(spots) OVER (PARTITION BY Station) AS share FROM per
