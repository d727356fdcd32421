-- Follow-ups of existing listings with the listing detail, newest note first per listing.
SELECT f.id AS followup_id, f.property_id, l.listing_id, l.title, l.price, f.note, f.status, f.next_follow_up,
       f.created_at,
       CAST(row_number() OVER (PARTITION BY f.property_id ORDER BY f.created_at DESC, f.id DESC) AS INTEGER) AS note_rank
FROM property_followups f JOIN listings l ON l.id = f.property_id
