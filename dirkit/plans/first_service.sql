-- Each provider's lowest-id service and that service's location.
SELECT s.provider_id, s.id AS service_id, s.location_id
FROM services s
WHERE s.provider_id IS NOT NULL
  AND s.id = (SELECT min(id) FROM services t WHERE t.provider_id = s.provider_id)
