-- Every stored alert, newest first.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
       id, keyword, property_id, source_name, status, notes, created_at
FROM monitoring_alerts ORDER BY position
