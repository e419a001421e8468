-- buy_delivery: DuckDB statement of the query's result over the stored tables.
WITH numbers AS (
  SELECT *, CASE WHEN regexp_full_match(trim(EstRatings), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(EstRatings) AS DOUBLE) END AS est,
         CASE WHEN regexp_full_match(trim(ActRatings), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(ActRatings) AS DOUBLE) END AS act
  FROM unified
), sums AS (
  SELECT Estimate, demo, count(*) AS lines, count(est + act) AS rated, coalesce(sum(est) FILTER (WHERE act IS NOT NULL), 0) AS est_trp,
         coalesce(sum(act) FILTER (WHERE est IS NOT NULL), 0) AS act_trp,
         count(*) FILTER (WHERE AirISCI != '' AND BuyCommercial != '' AND AirISCI != BuyCommercial) AS other_creative
  FROM numbers GROUP BY Estimate, demo
)
SELECT Estimate, demo, lines, rated, est_trp, act_trp, CASE WHEN est_trp != 0 THEN act_trp / est_trp END AS delivery, other_creative FROM sums
