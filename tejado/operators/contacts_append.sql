SELECT * REPLACE (
    regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, regexp_replace(company, '^\s+|\s+$', '', 'g') AS company,
    regexp_replace(phone, '^\s+|\s+$', '', 'g') AS phone, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email,
    regexp_replace(state, '^\s+|\s+$', '', 'g') AS state, regexp_replace(notes, '^\s+|\s+$', '', 'g') AS notes,
    regexp_replace(municipality, '^\s+|\s+$', '', 'g') AS municipality)
FROM (SELECT id, name, role, company, phone, email, state, municipality, notes, created_at FROM alliance_contacts)
WHERE regexp_matches(name, '\S')
