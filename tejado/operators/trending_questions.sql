-- Five most repeated exact titles, blank titles as 'Untitled discussion'.
WITH q AS (
  SELECT coalesce(nullif(title, ''), 'Untitled discussion') AS question, count(*) AS mentions
  FROM community_content GROUP BY 1
), t AS (SELECT * FROM q ORDER BY mentions DESC, question LIMIT 5)
SELECT 'q-' || CAST(row_number() OVER (ORDER BY mentions DESC, question) AS VARCHAR) AS id, question, mentions,
       'stable' AS trend
FROM t ORDER BY mentions DESC, question
