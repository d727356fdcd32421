SELECT id, listing_id, source_name,
       regexp_replace(title, '[0-9]([ .-]?[0-9]){6,}', '[redacted]', 'g') AS title,
       regexp_replace(description, '[0-9]([ .-]?[0-9]){6,}', '[redacted]', 'g') AS description,
       regexp_replace(address, '[0-9]([ .-]?[0-9]){6,}', '[redacted]', 'g') AS address,
       price, state, municipality
FROM listings
WHERE source_name IN (SELECT source_name FROM feed_sources WHERE lower(trim(status)) IN ('approved', 'manual_review'))
