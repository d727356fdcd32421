-- Listings breaking the listing contract, with the broken rules in order.
WITH d AS (
  SELECT source_name, listing_id FROM listings GROUP BY 1, 2 HAVING count(*) > 1
), e AS (
  SELECT l.id, list_filter([
    CASE WHEN trim(coalesce(l.listing_id, '')) = '' THEN 'listing_id_required' END,
    CASE WHEN trim(coalesce(l.source_name, '')) = '' THEN 'source_name_required' END,
    CASE WHEN trim(coalesce(l.legal_status, '')) = '' THEN 'legal_status_required' END,
    CASE WHEN d.listing_id IS NOT NULL THEN 'key_not_unique' END,
    CASE WHEN l.price < 0 THEN 'price_negative' END,
    CASE WHEN l.bedrooms < 0 OR l.bathrooms < 0 OR l.parking_spaces < 0 THEN 'counts_negative' END,
    CASE WHEN l.square_meters < 0 OR l.lot_meters < 0 THEN 'area_negative' END,
    CASE WHEN l.latitude < -90 OR l.latitude > 90 THEN 'latitude_range' END,
    CASE WHEN l.longitude < -180 OR l.longitude > 180 THEN 'longitude_range' END,
    CASE WHEN length(l.currency) > 10 THEN 'currency_length' END,
    CASE WHEN length(l.source_name) > 255 THEN 'source_name_length' END], lambda x: x IS NOT NULL) AS errors
  FROM listings l LEFT JOIN d ON l.source_name = d.source_name AND l.listing_id = d.listing_id
)
SELECT id, errors FROM e WHERE len(errors) > 0
