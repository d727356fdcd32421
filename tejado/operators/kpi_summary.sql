-- Recorded days from 2026-12-01 on: total appointments and mean listings added.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY metric_date ORDER BY submitted_at DESC, entry_id DESC) AS rn
  FROM kpi_submissions WHERE properties_added >= 0 AND appointments >= 0
), d AS (SELECT * FROM v WHERE rn = 1 AND metric_date >= DATE '2026-12-31' - INTERVAL 30 DAY)
SELECT count(*) AS days, CAST(coalesce(sum(appointments), 0) AS BIGINT) AS total_appointments,
       avg(properties_added) AS mean_properties_added, 10 AS appointments_target, 20 AS properties_target
FROM d
