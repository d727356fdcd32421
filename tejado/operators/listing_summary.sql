-- Count, legal-review count and exact median price of all listings.
SELECT count(*) AS total_count,
       count(*) FILTER (WHERE lower(trim(coalesce(legal_status, ''))) IN ('', 'manual_review', 'pending', 'unknown')) AS legal_review_count,
       CAST(quantile_cont(CAST(price AS DOUBLE), 0.5) AS DOUBLE) AS median_price
FROM listings
