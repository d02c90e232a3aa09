-- Number of listings of an unfiltered search.
SELECT count(*) AS total FROM services s
WHERE s.id IN (SELECT min(id) FROM services GROUP BY category_id, title)
