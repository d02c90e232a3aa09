-- Newest claim of every (user, provider) pair named by a claim request.
WITH pairs AS (SELECT DISTINCT user_id, provider_id FROM directory_requests
               WHERE action = 'claim' AND user_id IS NOT NULL AND provider_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, provider_id ORDER BY created_at DESC, id DESC) AS k
           FROM claim_requests)
SELECT p.user_id, p.provider_id, coalesce(r.status, 'none') AS status, r.id AS claim_id, r.created_at, r.updated_at
FROM pairs p LEFT JOIN ranked r ON r.user_id = p.user_id AND r.provider_id = p.provider_id AND r.k = 1
