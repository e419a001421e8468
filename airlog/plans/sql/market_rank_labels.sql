-- market_rank_labels: DuckDB statement of the query's result over the stored tables.
WITH
win AS (SELECT u.MktRank, u.Market FROM unified u
          WHERE CASE WHEN regexp_full_match(trim(u.AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(u.AirDate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '%m/%d/%Y')::DATE END BETWEEN DATE '2026-02-02' AND DATE '2026-02-08'),
g AS (SELECT MktRank, Market, count(*) AS lines,
             CAST(trunc(coalesce(CASE WHEN regexp_full_match(trim(MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(MktRank, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DOUBLE) END, 0)) AS BIGINT)::VARCHAR AS r FROM win GROUP BY MktRank, Market)
SELECT MktRank, Market, coalesce(Market, '') || ' ' || r AS Mkt_Rk,
       right('00' || r, 3) || ' -' || coalesce(Market, '') AS Rk_Mkt_padded,
       r || '-' || coalesce(Market, '') AS Rk_Mkt, CAST(lines AS BIGINT) AS lines
FROM g
