-- Price per square metre of MXN listings: exact median and mean per place.
WITH v AS (
  SELECT state, municipality, CAST(price AS DOUBLE) / CAST(square_meters AS DOUBLE) AS ppm2
  FROM listings WHERE price > 0 AND square_meters > 0 AND upper(trim(currency)) = 'MXN'
)
SELECT state, municipality, count(*) AS listings, quantile_cont(ppm2, 0.5) AS median_ppm2, avg(ppm2) AS mean_ppm2
FROM v GROUP BY state, municipality
