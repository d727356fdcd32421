-- Row counts of the three loaded tables.
SELECT 'properties' AS table_name, count(*) AS row_count FROM listings
UNION ALL SELECT 'community_content', count(*) FROM community_content
UNION ALL SELECT 'source_registry', count(DISTINCT coalesce(source_key, replace(lower(source_name), ' ', '_'))) FROM feed_sources
