-- Services deleted by their owners' requests; the first valid request deletes.
WITH r AS (SELECT DISTINCT ON (seq) * FROM directory_requests WHERE action = 'delete_service' ORDER BY seq),
ok AS (SELECT r.seq, r.service_id, s.provider_id FROM r
       JOIN services s ON s.id = r.service_id
       JOIN providers p ON p.id = s.provider_id AND p.user_id = r.user_id)
SELECT service_id, min(seq) AS seq, min(provider_id) AS provider_id FROM ok GROUP BY service_id
