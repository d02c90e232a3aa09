-- Listings whose place fields contain the word 'ward'.
WITH canon AS (SELECT s.* FROM services s
               WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title))
SELECT s.id, l.area, l.city, l.state, l.address
FROM canon s LEFT JOIN locations l ON l.id = s.location_id
WHERE lower(coalesce(l.area, '') || ' ' || coalesce(l.city, '') || ' ' || coalesce(l.state, '')
            || ' ' || coalesce(l.address, '')) LIKE '%ward%'
