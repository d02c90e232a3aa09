-- Outcome of every ownership claim request.
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, user_id, provider_id FROM directory_requests
           WHERE action = 'claim' ORDER BY seq),
own AS (SELECT user_id, min(id) AS own_min, max(id) AS own_max FROM providers
        WHERE user_id IS NOT NULL GROUP BY user_id),
act AS (SELECT DISTINCT user_id, provider_id FROM claim_requests WHERE status IN ('pending', 'approved')),
j AS (SELECT r.*, p.id AS pid, p.verified, p.user_id AS owner, o.own_min, o.own_max, a.user_id AS active
      FROM r LEFT JOIN providers p ON p.id = r.provider_id
      LEFT JOIN own o ON o.user_id = r.user_id
      LEFT JOIN act a ON a.user_id = r.user_id AND a.provider_id = r.provider_id),
s AS (SELECT *, CASE WHEN user_id IS NULL THEN 'no_user'
                     WHEN pid IS NULL THEN 'unknown_provider'
                     WHEN verified THEN 'already_verified'
                     WHEN owner = user_id THEN 'own_provider'
                     WHEN own_min IS NOT NULL AND (own_min <> provider_id OR own_max <> provider_id) THEN 'owns_other'
                     WHEN active IS NOT NULL THEN 'active_claim'
                     ELSE 'ok' END AS st FROM j),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, provider_id, st = 'ok' ORDER BY seq) AS k FROM s),
added AS (SELECT seq, (SELECT max(id) FROM claim_requests) + row_number() OVER (ORDER BY seq) AS claim_id
          FROM f WHERE st = 'ok' AND k = 1)
SELECT f.seq, CASE WHEN f.st <> 'ok' THEN f.st WHEN a.claim_id IS NULL THEN 'active_claim' ELSE 'added' END AS outcome,
       a.claim_id
FROM f LEFT JOIN added a ON a.seq = f.seq
