WITH placed AS (
    SELECT c.author_display_name, c.published_at, coalesce(
        (SELECT min(s.id) FROM community_content s
         WHERE s.comment_id = '' AND s.source_name = c.source_name AND s.discussion_id = c.discussion_id AND c.discussion_id <> ''),
        (SELECT min(s.id) FROM community_content s
         WHERE s.comment_id = '' AND s.source_name = c.source_name AND s.source_url = c.parent_url AND c.parent_url <> '')) AS id
    FROM community_content c
    WHERE c.comment_id IS DISTINCT FROM ''
)
SELECT s.id, s.source_name, count(p.id) AS replies,
       len(list_distinct(list_filter(list(p.author_display_name) || [s.author_display_name], lambda a: a <> ''))) AS participants,
       epoch_us(min(p.published_at) FILTER (p.published_at >= s.published_at) - s.published_at) / 3600000000.0 AS first_reply_hours,
       greatest(max(p.published_at), s.published_at) AS last_activity_at
FROM community_content s LEFT JOIN placed p ON p.id = s.id
WHERE s.comment_id = ''
GROUP BY s.id, s.source_name, s.author_display_name, s.published_at
