-- Providers whose latest rating, claim, request naming them or request by their owner
-- is older than 180 days before the newest logged request, or who have none.
WITH as_of AS (SELECT max(ts) AS t FROM directory_requests),
named AS (SELECT provider_id, max(t) AS t FROM (
            SELECT provider_id, created_at AS t FROM ratings
            UNION ALL SELECT provider_id, created_at FROM claim_requests
            UNION ALL SELECT provider_id, ts FROM directory_requests WHERE provider_id IS NOT NULL)
          GROUP BY provider_id),
owner AS (SELECT user_id, max(ts) AS t FROM directory_requests WHERE user_id IS NOT NULL GROUP BY user_id),
act AS (SELECT p.id AS provider_id, p.business_name, p.verified,
               CASE WHEN n.t IS NULL THEN o.t WHEN o.t IS NULL THEN n.t ELSE greatest(n.t, o.t) END AS last_activity
        FROM providers p LEFT JOIN named n ON n.provider_id = p.id LEFT JOIN owner o ON o.user_id = p.user_id)
SELECT act.provider_id, act.business_name, act.verified, act.last_activity,
       date_diff('day', CAST(act.last_activity AS DATE), CAST(as_of.t AS DATE)) AS idle_days
FROM act, as_of
WHERE act.last_activity IS NULL OR act.last_activity < as_of.t - INTERVAL 180 DAY
