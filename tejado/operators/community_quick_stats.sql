-- Headline community numbers; net sentiment rounded half to even to one decimal.
WITH c AS (
  SELECT count(*) AS questions, count(DISTINCT source_name) AS sources,
         count(DISTINCT CASE WHEN municipality <> '' THEN municipality END) AS topics,
         count(*) FILTER (WHERE lower(sentiment) = 'positive') AS p,
         count(*) FILTER (WHERE lower(sentiment) = 'negative') AS g
  FROM community_content
)
SELECT questions, sources, topics,
       CAST(coalesce(round_even((p - g) * 100.0 / nullif(questions, 0), 1), 0) AS DOUBLE) AS net_sentiment,
       CASE WHEN coalesce(round_even((p - g) * 100.0 / nullif(questions, 0), 1), 0) > 0 THEN 'positive' ELSE 'neutral' END AS sentiment_label
FROM c
