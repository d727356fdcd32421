-- Days from creation to last sighting per place: exact median, mean and sold or withdrawn.
WITH d AS (
  SELECT state, municipality, listing_status,
         date_diff('day', CAST(created_at AS DATE), CAST(last_seen_at AS DATE)) AS dom
  FROM listings
)
SELECT state, municipality, count(*) AS listings, quantile_cont(dom, 0.5) AS median_dom, avg(dom) AS mean_dom,
       count(*) FILTER (WHERE lower(trim(listing_status)) IN ('sold', 'withdrawn')) AS sold_or_withdrawn
FROM d WHERE dom >= 0 GROUP BY state, municipality
