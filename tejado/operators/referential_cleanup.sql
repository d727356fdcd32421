SELECT 'property_followups' AS table_name, id AS row_id, property_id
FROM property_followups WHERE property_id IN (SELECT id FROM listings)
UNION ALL
SELECT 'monitoring_alerts', id, CASE WHEN property_id IN (SELECT id FROM listings) THEN property_id END
FROM monitoring_alerts
