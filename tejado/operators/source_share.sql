-- Rows per source and their share of all rows.
SELECT coalesce(nullif(source_name, ''), 'Unknown') AS source, count(*) AS discussion_count, count(*) AS questions,
       count(*) * 100.0 / (SELECT count(*) FROM community_content) AS percentage, 'stable' AS trend
FROM community_content GROUP BY 1
