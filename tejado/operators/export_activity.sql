-- Exports and failures per report type and format.
SELECT report_type, format, count(*) AS exports, count(*) FILTER (WHERE status = 'failed') AS failed,
       max(created_at) AS last_export
FROM export_history GROUP BY report_type, format
