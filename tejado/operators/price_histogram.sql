-- Listings per state in 500,000-wide price buckets.
SELECT state, CAST(floor(price / 500000) AS BIGINT) AS bucket,
       CAST(floor(price / 500000) * 500000 AS DECIMAL(18,2)) AS bucket_low, count(*) AS listings
FROM listings WHERE price IS NOT NULL AND price >= 0 GROUP BY 1, 2, 3
