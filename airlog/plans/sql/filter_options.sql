-- filter_options: DuckDB statement of the query's result over the stored tables.
SELECT name AS filter, value, count(*) AS rows
FROM (UNPIVOT (SELECT Affiliation, DEMO, STA_Type, Owner, Daypart, AirISCI, Market, Product, Station FROM report)
      ON Affiliation, DEMO, STA_Type, Owner, Daypart, AirISCI, Market, Product, Station INTO NAME name VALUE value)
GROUP BY ALL
