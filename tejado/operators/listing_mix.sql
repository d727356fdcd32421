-- Count and unrounded mean price by source and by property type.
SELECT 'source_name' AS dimension, source_name AS value, count(*) AS listings, avg(CAST(price AS DOUBLE)) AS avg_price
FROM listings GROUP BY source_name
UNION ALL
SELECT 'property_type', property_type, count(*), avg(CAST(price AS DOUBLE))
FROM listings GROUP BY property_type
ORDER BY dimension, listings DESC, value NULLS FIRST
