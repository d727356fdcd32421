-- Contacts by name (NULL first), ties by id.
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, id) AS INTEGER) AS position,
       id, name, role, company, phone, email, state AS location, notes
FROM alliance_contacts ORDER BY position
