-- Per Monday and state: listings on the market that day, and listings created in that week.
WITH days AS (
  SELECT state, created_at::date AS first_day, last_seen_at::date AS last_day,
         date_trunc('week', created_at)::date AS first_week FROM listings
), weeks AS (
  SELECT state, unnest(generate_series(first_week, greatest(last_day, first_week), INTERVAL 7 DAYS))::date AS week_start,
         first_day, last_day, first_week FROM days
)
SELECT week_start, state, count(*) FILTER (week_start >= first_day AND week_start <= last_day) AS on_market,
       count(*) FILTER (week_start = first_week) AS new_listings
FROM weeks GROUP BY 1, 2
HAVING on_market > 0 OR new_listings > 0
