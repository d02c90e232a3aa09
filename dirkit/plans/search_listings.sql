-- Every listing of the directory, ranked: one service per (category_id, title)
-- with the lowest id, joined with location, provider, category and the
-- provider's rating (mean rounded half up to one decimal), ordered rated first,
-- by average, by count, by lower-cased raw title and by id.
WITH canon AS (
    SELECT s.* FROM services s
    WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title)
), stats AS (
    SELECT provider_id, sum(score) AS s, count(*) AS c FROM ratings GROUP BY provider_id
), prov AS (
    SELECT p.id AS provider_id, p.business_name, p.phone, p.verified,
           CASE WHEN st.c > 0 THEN floor((20 * st.s + st.c) / (2 * st.c)) / 10.0 ELSE 0.0 END
               AS average_rating,
           coalesce(st.c, 0) AS total_ratings
    FROM providers p LEFT JOIN stats st ON st.provider_id = p.id
), listing AS (
    SELECT c.id, c.title, c.image_url, c.price, c.description, c.provider_id,
           l.area, l.city, l.state, l.address, pr.phone AS provider_phone,
           pr.business_name AS provider_name, coalesce(pr.verified, false) AS provider_verified,
           cat.name AS category_name, coalesce(pr.average_rating, 0.0) AS average_rating,
           coalesce(pr.total_ratings, 0) AS total_ratings
    FROM canon c
    LEFT JOIN locations l ON l.id = c.location_id
    LEFT JOIN prov pr ON pr.provider_id = c.provider_id
    LEFT JOIN categories cat ON cat.id = c.category_id
)
SELECT row_number() OVER (ORDER BY total_ratings > 0 DESC, average_rating DESC, total_ratings DESC,
                                   lower(title) ASC NULLS FIRST, id ASC) AS position,
       id,
       CASE WHEN trim(coalesce(title, '')) = '' THEN '' ELSE array_to_string(list_transform(
           regexp_split_to_array(trim(title), '\s+'),
           lambda w: CASE WHEN regexp_full_match(w, '[A-Z]{2,}') THEN w
                     ELSE upper(substr(w, 1, 1)) || lower(substr(w, 2)) END), ' ') END AS title,
       image_url, price, description, provider_id,
       area AS location_name, city AS location_city, state AS location_state,
       address AS location_address, provider_phone,
       CASE WHEN trim(coalesce(provider_name, '')) = '' THEN '' ELSE array_to_string(list_transform(
           regexp_split_to_array(trim(provider_name), '\s+'),
           lambda w: CASE WHEN regexp_full_match(w, '[A-Z]{2,}') THEN w
                     ELSE upper(substr(w, 1, 1)) || lower(substr(w, 2)) END), ' ') END AS provider_name,
       provider_verified, category_name, average_rating, total_ratings
FROM listing
