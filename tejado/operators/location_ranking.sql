WITH recent AS (
    SELECT municipality, CAST(published_at AS DATE) > DATE '2026-12-24' AS now,
           CASE lower(sentiment) WHEN 'positive' THEN 100.0 WHEN 'negative' THEN -100.0 ELSE 0.0 END AS mood
    FROM community_content
    WHERE CAST(published_at AS DATE) > DATE '2026-12-17' AND CAST(published_at AS DATE) <= DATE '2026-12-31'
      AND municipality NOT IN ('', 'all')
), trends AS (
    SELECT municipality AS neighborhood, count(*) FILTER (now) AS mentions, count(*) FILTER (NOT now) AS previous_mentions,
           avg(mood) FILTER (now) AS sentiment
    FROM recent GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, neighborhood) AS INTEGER) AS rank, neighborhood, mentions,
       (mentions - previous_mentions) * 100.0 / nullif(previous_mentions, 0) AS trend_percent
FROM trends
