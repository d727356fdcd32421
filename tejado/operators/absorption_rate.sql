-- Listings on the market per place and month, and those of them sold or withdrawn in it.
WITH spans AS (
  SELECT state, municipality, last_seen_at, lower(trim(listing_status)) IN ('sold', 'withdrawn') AS gone,
         unnest(generate_series(date_trunc('month', created_at::date), date_trunc('month', last_seen_at::date), INTERVAL 1 MONTH))::date AS month
  FROM listings WHERE created_at::date <= last_seen_at::date
)
SELECT state, municipality, month, count(*) AS on_market,
       count(*) FILTER (gone AND month = date_trunc('month', last_seen_at)::date) AS sold_or_withdrawn,
       count(*) FILTER (gone AND month = date_trunc('month', last_seen_at)::date) / count(*) AS absorption_rate
FROM spans GROUP BY 1, 2, 3
