WITH recent AS (
    SELECT municipality, neighborhood,
           CASE lower(sentiment) WHEN 'positive' THEN 100.0 WHEN 'negative' THEN -100.0 ELSE 0.0 END AS mood,
           list_transform(extracted_keywords, lambda k: strip_accents(lower(k))) AS topics
    FROM community_content
    WHERE CAST(published_at AS DATE) > DATE '2026-12-01' AND CAST(published_at AS DATE) <= DATE '2026-12-31'
      AND municipality NOT IN ('', 'all') AND neighborhood NOT IN ('', 'all')
)
SELECT municipality, neighborhood, count(*) AS posts,
       avg(mood) FILTER (list_has_any(topics, ['seguridad'])) AS safety,
       avg(mood) FILTER (list_has_any(topics, ['amenidades', 'servicios', 'escuelas', 'transporte'])) AS amenities,
       avg(mood) FILTER (list_has_any(topics, ['preventa', 'desarrolladora'])) AS development,
       avg(mood) FILTER (list_has_any(topics, ['plusvalia'])) AS gentrification
FROM recent
GROUP BY ALL
