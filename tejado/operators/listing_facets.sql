-- Distinct non-NULL state, property type and source name values.
SELECT DISTINCT 'state' AS facet, state AS value FROM listings WHERE state IS NOT NULL
UNION SELECT DISTINCT 'property_type', property_type FROM listings WHERE property_type IS NOT NULL
UNION SELECT DISTINCT 'source_name', source_name FROM listings WHERE source_name IS NOT NULL
ORDER BY facet, value
