-- Listings whose joined text contains the word 'repair'.
WITH canon AS (SELECT s.* FROM services s
               WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title))
SELECT s.id, s.title, s.category_id
FROM canon s
LEFT JOIN locations l ON l.id = s.location_id
LEFT JOIN providers p ON p.id = s.provider_id
LEFT JOIN categories c ON c.id = s.category_id
WHERE lower(coalesce(s.title, '') || ' ' || coalesce(s.description, '') || ' ' || coalesce(p.business_name, '')
            || ' ' || coalesce(c.name, '') || ' ' || coalesce(l.area, '') || ' ' || coalesce(l.city, '')
            || ' ' || coalesce(l.state, '') || ' ' || coalesce(l.address, '')) LIKE '%repair%'
