-- Listings kept for 'all' and for each category id present among listings.
WITH canon AS (SELECT s.* FROM services s
               WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title))
SELECT 'all' AS category_param, id, category_id FROM canon
UNION ALL
SELECT CAST(category_id AS VARCHAR) AS category_param, id, category_id FROM canon WHERE category_id IS NOT NULL
