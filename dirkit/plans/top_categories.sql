-- The six categories with the most services and their per-service weighted rating.
WITH st AS (SELECT r.provider_id, sum(r.score) AS s, count(*) AS c FROM ratings r
            WHERE r.provider_id IN (SELECT id FROM providers) GROUP BY r.provider_id),
pairs AS (SELECT category_id, provider_id, count(*) AS n FROM services
          WHERE category_id IS NOT NULL GROUP BY category_id, provider_id),
per AS (SELECT pr.category_id, sum(pr.n) AS service_count, sum(pr.n * coalesce(st.s, 0)) AS ws,
               sum(pr.n * coalesce(st.c, 0)) AS wc, sum(coalesce(st.c, 0)) AS total_ratings
        FROM pairs pr LEFT JOIN st ON st.provider_id = pr.provider_id GROUP BY pr.category_id)
SELECT row_number() OVER (ORDER BY per.service_count DESC, per.category_id) AS position,
       c.id, c.name, c.image_url, per.service_count,
       CASE WHEN per.wc > 0 THEN floor((20 * per.ws + per.wc) / (2 * per.wc)) / 10.0 ELSE 0.0 END AS average_rating,
       per.total_ratings
FROM per JOIN categories c ON c.id = per.category_id
ORDER BY per.service_count DESC, per.category_id
LIMIT 6
