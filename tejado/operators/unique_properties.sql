WITH placed AS (
    SELECT id, price,
           lower(trim(regexp_replace(address, '\s+', ' ', 'g'))) AS address,
           lower(trim(regexp_replace(municipality, '\s+', ' ', 'g'))) AS municipality,
           lower(trim(regexp_replace(state, '\s+', ' ', 'g'))) AS state
    FROM listings WHERE trim(address) <> '' AND price > 0
), gaps AS (
    SELECT *, CASE WHEN (price - lag(price) OVER place) * 100 <= price THEN 0 ELSE 1 END AS gap
    FROM placed WINDOW place AS (PARTITION BY address, municipality, state ORDER BY price, id)
), runs AS (
    SELECT *, sum(gap) OVER (PARTITION BY address, municipality, state ORDER BY price, id) AS run FROM gaps
), properties AS (
    SELECT id, min(id) OVER (PARTITION BY address, municipality, state, run) AS property_id FROM runs
)
SELECT coalesce(p.property_id, l.id) AS property_id, count(*) AS listings,
       list_sort(list(DISTINCT l.source_name)) AS sources,
       last(l.id ORDER BY l.last_seen_at NULLS FIRST, l.id) AS current_id,
       last(l.price ORDER BY l.last_seen_at NULLS FIRST, l.id) AS price,
       last(l.listing_status ORDER BY l.last_seen_at NULLS FIRST, l.id) AS listing_status,
       min(l.price) FILTER (l.price > 0) AS lowest_price,
       min(l.created_at) AS first_seen_at, max(l.last_seen_at) AS last_seen_at
FROM listings l LEFT JOIN properties p USING (id)
GROUP BY ALL
