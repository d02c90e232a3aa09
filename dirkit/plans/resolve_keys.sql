-- Catalogue entries resolved to ids by exact names.
WITH cats AS (SELECT name, max(id) AS category_id FROM categories GROUP BY name),
provs AS (SELECT business_name, max(id) AS provider_id FROM providers GROUP BY business_name),
areas AS (SELECT area, max(id) AS location_id FROM locations GROUP BY area)
SELECT e.seq, c.category_id, p.provider_id, a.location_id
FROM catalog_entries e
JOIN cats c ON c.name = e.category
JOIN provs p ON p.business_name = e.business_name
JOIN areas a ON a.area IS NOT DISTINCT FROM e.area
