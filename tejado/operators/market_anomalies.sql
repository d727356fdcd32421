WITH added AS (
    SELECT municipality, CAST(date_trunc('week', created_at) AS DATE) AS week_start, price
    FROM listings
    WHERE municipality NOT IN ('', 'all')
      AND CAST(date_trunc('week', created_at) AS DATE) + 6 <= DATE '2026-12-31'
), calendar AS (
    SELECT municipality, CAST(unnest(generate_series(min(week_start), DATE '2026-12-31', INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM added GROUP BY municipality
), metrics AS (
    SELECT 'volume' AS metric, c.municipality, c.week_start, CAST(count(a.municipality) AS DOUBLE) AS value
    FROM calendar c LEFT JOIN added a USING (municipality, week_start)
    WHERE c.week_start + 6 <= DATE '2026-12-31'
    GROUP BY ALL
    UNION ALL
    SELECT 'price', municipality, week_start, median(CAST(price AS DOUBLE))
    FROM added WHERE price > 0 GROUP BY ALL
    UNION ALL
    SELECT 'sentiment', municipality, CAST(date_trunc('week', published_at) AS DATE) AS week_start,
           (count(*) FILTER (lower(sentiment) = 'positive') - count(*) FILTER (lower(sentiment) = 'negative')) * 100.0 / count(*)
    FROM community_content
    WHERE municipality NOT IN ('', 'all')
      AND CAST(date_trunc('week', published_at) AS DATE) + 6 <= DATE '2026-12-31'
    GROUP BY ALL
), held AS (
    SELECT m.metric, m.municipality, m.week_start, m.value, avg(b.value) AS baseline_mean, stddev_samp(b.value) AS spread
    FROM metrics m
    JOIN metrics b ON b.metric = m.metric AND b.municipality = m.municipality
                  AND b.week_start < m.week_start AND b.week_start >= m.week_start - 84
    GROUP BY ALL
    HAVING count(*) >= 8 AND min(b.value) < max(b.value)
)
SELECT metric, municipality, week_start, value, baseline_mean, (value - baseline_mean) / spread AS deviations
FROM held
WHERE abs(value - baseline_mean) > 2 * spread
