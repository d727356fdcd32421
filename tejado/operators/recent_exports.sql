-- Twenty most recent exports.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
       id, report_type, format, filename, filters, status, created_at
FROM export_history ORDER BY created_at DESC, id DESC LIMIT 20
