SELECT id, property_id, regexp_replace(note, '^\s+|\s+$', '', 'g') AS note, coalesce(nullif(status, ''), 'open') AS status,
       next_follow_up, created_at
FROM property_followups
WHERE regexp_matches(note, '\S') AND property_id IN (SELECT id FROM listings)
