-- Price bands, quartiles of days on market, and two weeks of community posts per neighbourhood.
WITH market AS (
  SELECT municipality, colonia, count(*) AS listings, count(*) FILTER (price < 2000000) AS below_2m,
         count(*) FILTER (price >= 2000000 AND price < 5000000) AS from_2m,
         count(*) FILTER (price >= 5000000 AND price < 10000000) AS from_5m,
         count(*) FILTER (price >= 10000000 AND price < 20000000) AS from_10m,
         count(*) FILTER (price >= 20000000 OR price IS NULL) AS from_20m,
         quantile_cont(last_seen_at::date - created_at::date, [0.25, 0.5, 0.75])
           FILTER (last_seen_at::date >= created_at::date) AS dom
  FROM listings WHERE municipality <> '' AND colonia <> '' GROUP BY 1, 2
), recent AS (
  SELECT * FROM community_content
  WHERE published_at::date > DATE '2026-12-31' - 14 AND published_at::date <= DATE '2026-12-31'
), mood AS (
  SELECT municipality, neighborhood AS colonia, count(*) AS posts,
         (count(*) FILTER (lower(sentiment) = 'positive') - count(*) FILTER (lower(sentiment) = 'negative')) * 100.0::double / count(*) AS net_sentiment,
         list_sort(list_distinct(list_filter(flatten(list(coalesce(housing_program_references, []))), lambda x: x <> ''))) AS programs
  FROM recent GROUP BY 1, 2
)
SELECT municipality, colonia, listings, below_2m, from_2m, from_5m, from_10m, from_20m,
       dom[1] AS dom_q1, dom[2] AS dom_median, dom[3] AS dom_q3, coalesce(posts, 0) AS posts, net_sentiment,
       coalesce(programs, []) AS programs
FROM market LEFT JOIN mood USING (municipality, colonia)
