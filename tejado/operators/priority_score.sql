-- Priority score of every listing, no filter, in exact integer arithmetic (prices in cents).
WITH t AS (
  SELECT sum(CAST(price * 100 AS HUGEINT)) AS s, count(price) AS n FROM listings
), parts AS (
  SELECT l.id, CAST(l.price * 100 AS HUGEINT) AS p, t.s, t.n,
         (CASE replace(lower(l.source_name), ' ', '_')
            WHEN 'public_registry_mx' THEN 22 WHEN 'mercado_libre_inmuebles' THEN 18
            WHEN 'propiedades.com' THEN 18 WHEN 'icasas.mx' THEN 15 WHEN 'vibe_anuncios' THEN 12
            WHEN 'mitula_mexico' THEN 10 WHEN 'casas_y_terrenos' THEN 8 WHEN 'lamudi_mexico' THEN 6
            WHEN 'vive_anuncios' THEN 5 ELSE 10 END)
         + (CASE WHEN lower(l.listing_status) IN ('nuevo', 'new', 'active', 'available', 'disponible') THEN 15 ELSE 5 END)
         + (CASE WHEN lower(l.legal_status) IN ('libre', 'clear', 'sin gravamen', 'sin carga') THEN 10 ELSE 0 END)
         + (CASE WHEN trim(coalesce(l.state, '')) <> '' THEN 5 ELSE 0 END) AS rest
  FROM listings l CROSS JOIN t
), ratio AS (
  SELECT id,
         CASE WHEN s IS NULL OR s <= 0 OR p IS NULL THEN CAST((50 + rest) * 99 AS HUGEINT)
              ELSE ((55 + rest) * s + 35 * greatest(s - abs(p * n - s), 0)) * 99 END AS num,
         CASE WHEN s IS NULL OR s <= 0 OR p IS NULL THEN CAST(142 AS HUGEINT) ELSE 142 * s END AS den
  FROM parts
)
SELECT id, CAST(least(99, greatest(15, (2 * num + den) // (2 * den))) AS INTEGER) AS score
FROM ratio ORDER BY id
