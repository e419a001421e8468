-- filtered_extract: DuckDB statement of the query's result over the stored tables.
SELECT * FROM report WHERE DEMO = 'HH' AND STA_Type = 'Full Power' AND Affiliation IN ('PRM', 'PRM Plus')
  AND AirDate BETWEEN DATE '2026-02-02' AND DATE '2026-02-05'
