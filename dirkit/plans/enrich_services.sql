-- Every service with its location, provider, category and the provider's rating.
WITH st AS (SELECT provider_id, sum(score) AS s, count(*) AS c FROM ratings GROUP BY provider_id)
SELECT s.id, s.title, s.description, s.price, s.image_url, s.category_id, s.provider_id, s.location_id,
       l.area, l.city, l.state, l.address, p.business_name AS provider_name, p.phone AS provider_phone,
       coalesce(p.verified, false) AS provider_verified, c.name AS category_name,
       CASE WHEN p.id IS NOT NULL AND st.c > 0 THEN floor((20 * st.s + st.c) / (2 * st.c)) / 10.0 ELSE 0.0 END
           AS average_rating,
       CASE WHEN p.id IS NOT NULL THEN coalesce(st.c, 0) ELSE 0 END AS total_ratings
FROM services s
LEFT JOIN locations l ON l.id = s.location_id
LEFT JOIN providers p ON p.id = s.provider_id
LEFT JOIN st ON st.provider_id = p.id
LEFT JOIN categories c ON c.id = s.category_id
