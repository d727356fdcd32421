-- Latest valid submission per metric date, notes stripped.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY metric_date ORDER BY submitted_at DESC, entry_id DESC) AS rn
  FROM kpi_submissions WHERE properties_added >= 0 AND appointments >= 0
)
SELECT metric_date, properties_added, appointments, regexp_replace(notes, '^\s+|\s+$', '', 'g') AS notes, entry_id
FROM v WHERE rn = 1
