-- Posts per day and topic over the 90 days up to 2026-12-31.
WITH p AS (
  SELECT CAST(published_at AS DATE) AS date,
         list_distinct(list_filter(extracted_keywords, lambda x: x IS NOT NULL AND x <> '')) AS ts
  FROM community_content
  WHERE CAST(published_at AS DATE) > DATE '2026-12-31' - INTERVAL 90 DAY AND CAST(published_at AS DATE) <= DATE '2026-12-31'
)
SELECT date, topic, count(*) AS mentions FROM (SELECT date, unnest(ts) AS topic FROM p) GROUP BY date, topic
