SELECT CAST(published_at AS DATE) AS date, count(*) AS posts,
       count(*) FILTER (lower(sentiment) = 'positive') * 100.0 / count(*) AS positive,
       count(*) FILTER (lower(sentiment) IS NULL OR lower(sentiment) NOT IN ('positive', 'negative')) * 100.0 / count(*) AS neutral,
       count(*) FILTER (lower(sentiment) = 'negative') * 100.0 / count(*) AS negative
FROM community_content
WHERE CAST(published_at AS DATE) > DATE '2026-12-01' AND CAST(published_at AS DATE) <= DATE '2026-12-31'
GROUP BY ALL
