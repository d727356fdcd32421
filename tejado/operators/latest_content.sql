SELECT CAST(row_number() OVER (ORDER BY published_at DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       id, content_id, source_name, published_at
FROM community_content
ORDER BY position LIMIT 1000
