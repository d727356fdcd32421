-- Each concern's percentage of its intent's total.
WITH concerns AS (
  WITH p AS (
    SELECT CASE lower(trim(transaction_context))
             WHEN 'buying' THEN 'buying' WHEN 'compra' THEN 'buying' WHEN 'selling' THEN 'selling'
             WHEN 'venta' THEN 'selling' WHEN 'renting' THEN 'renting' WHEN 'renta' THEN 'renting'
             ELSE 'DISCUSSION' END AS intent,
           list_distinct(list_filter(extracted_keywords, lambda x: x IS NOT NULL AND x <> '')) AS ts
    FROM community_content
  )
  SELECT intent, topic, count(*) AS count FROM (SELECT intent, unnest(ts) AS topic FROM p) GROUP BY intent, topic
)
SELECT intent, topic AS concern, "count", "count" * 100.0::double / sum("count") OVER (PARTITION BY intent) AS percentage
FROM concerns
