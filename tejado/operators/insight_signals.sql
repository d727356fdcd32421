WITH posts AS (
    SELECT *, CAST(published_at AS DATE) AS day,
           list_distinct(list_filter(extracted_keywords, lambda k: k <> '')) AS topics
    FROM community_content
), periods AS (
    SELECT *, day > DATE '2026-12-24' AS now FROM posts WHERE day > DATE '2026-12-17' AND day <= DATE '2026-12-31'
), mentions AS (
    SELECT topic, count(*) FILTER (now) AS n, count(*) FILTER (NOT now) AS before
    FROM (SELECT now, unnest(topics) AS topic FROM periods) GROUP BY topic
), growth AS (
    SELECT 'trend' AS type, topic AS subject, (n - before) * 100.0 / before AS metric
    FROM mentions WHERE before > 0 ORDER BY metric DESC, n DESC, topic LIMIT 1
), shares AS (
    SELECT municipality, count(*) FILTER (now AND lower(sentiment) = 'positive') * 100.0 / nullif(count(*) FILTER (now), 0)
         - count(*) FILTER (NOT now AND lower(sentiment) = 'positive') * 100.0 / nullif(count(*) FILTER (NOT now), 0) AS change
    FROM periods WHERE municipality NOT IN ('', 'all') GROUP BY municipality
), shift AS (
    SELECT 'sentiment_shift' AS type, municipality AS subject, change AS metric
    FROM shares WHERE change IS NOT NULL ORDER BY round(abs(change), 9) DESC, municipality LIMIT 1
), gap AS (
    SELECT 'content_gap' AS type, topic AS subject, CAST(count(*) AS DOUBLE) AS metric
    FROM (SELECT unnest(topics) AS topic FROM posts p
          WHERE comment_id = '' AND discussion_id <> '' AND NOT EXISTS (
              SELECT 1 FROM community_content c WHERE c.comment_id <> '' AND c.discussion_id = p.discussion_id))
    GROUP BY topic ORDER BY metric DESC, topic LIMIT 1
)
FROM growth UNION ALL FROM shift UNION ALL FROM gap
