-- Sentiment shares of all posts as one row dated 2026-12-31.
WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE lower(sentiment) = 'positive') AS p,
         count(*) FILTER (WHERE lower(sentiment) = 'negative') AS g
  FROM community_content
)
SELECT DATE '2026-12-31' AS date, p * 100.0 / n AS positive, (n - p - g) * 100.0 / n AS neutral,
       g * 100.0 / n AS negative, 100.0 AS total
FROM c WHERE n > 0
