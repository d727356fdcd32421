-- Posts breaking the post contract, with the broken rules in order.
WITH repeated AS (
  SELECT source_name, content_id FROM community_content
  WHERE source_name IS NOT NULL AND content_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
), checked AS (
  SELECT id, list_filter([
    CASE WHEN trim(coalesce(content_id, '')) = '' THEN 'content_id_required' END,
    CASE WHEN trim(coalesce(source_key, '')) = '' THEN 'source_key_required' END,
    CASE WHEN trim(coalesce(source_name, '')) = '' THEN 'source_name_required' END,
    CASE WHEN trim(coalesce(source_type, '')) = '' THEN 'source_type_required' END,
    CASE WHEN trim(coalesce(platform, '')) = '' THEN 'platform_required' END,
    CASE WHEN crawl_timestamp IS NULL THEN 'crawl_timestamp_required' END,
    CASE WHEN content_type NOT IN ('forum_posts', 'questions_answers', 'discussions', 'comments', 'public_social_posts',
      'public_video_comments', 'articles', 'community_discussions', 'housing_program_questions',
      'real_estate_investment_discussions', 'community_discussion') THEN 'content_type_allowed' END,
    CASE WHEN EXISTS (FROM repeated r WHERE r.source_name = c.source_name AND r.content_id = c.content_id) THEN 'key_not_unique' END,
    CASE WHEN trim(source_key) <> '' AND NOT EXISTS (FROM feed_sources f WHERE
      coalesce(f.source_key, replace(lower(f.source_name), ' ', '_')) = c.source_key) THEN 'source_key_unknown' END,
    CASE WHEN greatest(length(content_id), length(source_key), length(source_name), length(author_display_name),
        length(discussion_id), length(comment_id), length(state), length(municipality), length(neighborhood)) > 255
      OR greatest(length(source_type), length(platform), length(content_type), length(property_type)) > 100
      OR greatest(length(sentiment), length(legal_status)) > 50 OR length(language) > 20 THEN 'too_long' END],
    lambda x: x IS NOT NULL) AS errors
  FROM community_content c
)
SELECT id, errors FROM checked WHERE len(errors) > 0
