-- spot_dedup: DuckDB statement of the query's result over the stored tables.
SELECT Station, AirDate, AirTime, Product, count(*) AS demos, max(Length_in_Min) AS minutes, sum(TRP) AS trp,
       CASE WHEN min(Daypart) = max(Daypart) THEN min(Daypart) END AS daypart
FROM report WHERE Product IS NOT NULL GROUP BY ALL
