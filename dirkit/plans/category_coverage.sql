-- Listings, distinct providers and distinct rated providers per category, city and state.
WITH canon AS (SELECT s.* FROM services s
               WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title)),
rated AS (SELECT DISTINCT provider_id FROM ratings)
SELECT c.category_id, cat.name AS category_name, l.city, l.state,
       count(*) AS listings,
       count(DISTINCT c.provider_id) AS providers,
       count(DISTINCT CASE WHEN r.provider_id IS NOT NULL THEN c.provider_id END) AS rated_providers
FROM canon c
LEFT JOIN locations l ON l.id = c.location_id
LEFT JOIN rated r ON r.provider_id = c.provider_id
LEFT JOIN categories cat ON cat.id = c.category_id
GROUP BY c.category_id, cat.name, l.city, l.state
