-- Price statistics per state and municipality, no filter.
WITH g AS (
  SELECT state, municipality, count(*) AS total_listings,
         sum(CAST(price * 100 AS HUGEINT)) AS s, count(price) AS n,
         min(price) AS min_price, max(price) AS max_price
  FROM listings GROUP BY state, municipality
)
SELECT state, municipality, total_listings,
       CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) END / 100.0 AS DECIMAL(18,2)) AS avg_price,
       min_price, max_price
FROM g ORDER BY total_listings DESC, state, municipality
