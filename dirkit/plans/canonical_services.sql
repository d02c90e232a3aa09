-- One service per (category_id, title): the lowest id.
SELECT s.* FROM services s
WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title)
