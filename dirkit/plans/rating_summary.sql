-- Per stored provider: mean score rounded half up to one decimal and rating count.
WITH st AS (SELECT provider_id, sum(score) AS s, count(*) AS c FROM ratings GROUP BY provider_id)
SELECT p.id AS provider_id,
       CASE WHEN st.c > 0 THEN floor((20 * st.s + st.c) / (2 * st.c)) / 10.0 ELSE 0.0 END AS average_rating,
       coalesce(st.c, 0) AS total_ratings
FROM providers p LEFT JOIN st ON st.provider_id = p.id
