-- Ten municipalities with most rows (NULL left out).
WITH m AS (
  SELECT municipality, count(*) AS mentions FROM community_content WHERE municipality IS NOT NULL GROUP BY 1
), t AS (SELECT * FROM m ORDER BY mentions DESC, municipality LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, municipality) AS INTEGER) AS rank,
       municipality AS neighborhood, mentions, mentions AS discussion_count
FROM t ORDER BY rank
