SELECT CAST(published_at AS DATE) AS date,
       nullif(count(*) FILTER (list_contains(extracted_keywords, 'renta')), 0) AS renta,
       nullif(count(*) FILTER (list_contains(extracted_keywords, 'agua')), 0) AS agua,
       nullif(count(*) FILTER (list_contains(extracted_keywords, 'seguridad')), 0) AS seguridad
FROM community_content
WHERE CAST(published_at AS DATE) > DATE '2026-12-31' - INTERVAL 90 DAY AND CAST(published_at AS DATE) <= DATE '2026-12-31'
  AND list_has_any(extracted_keywords, ['renta', 'agua', 'seguridad'])
GROUP BY ALL
