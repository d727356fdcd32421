-- Price statistics per state and price band, no filter.
WITH b AS (
  SELECT state, price,
         CASE WHEN price < 2000000 THEN '<2M' WHEN price < 5000000 THEN '2M-5M'
              WHEN price < 10000000 THEN '5M-10M' WHEN price < 20000000 THEN '10M-20M'
              ELSE '20M+' END AS price_band
  FROM listings
), g AS (
  SELECT state, price_band, count(*) AS total_listings,
         sum(CAST(price * 100 AS HUGEINT)) AS s, count(price) AS n,
         min(price) AS min_price, max(price) AS max_price
  FROM b GROUP BY state, price_band
)
SELECT state, price_band, total_listings,
       CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) END / 100.0 AS DECIMAL(18,2)) AS avg_price,
       min_price, max_price
FROM g ORDER BY state, price_band
