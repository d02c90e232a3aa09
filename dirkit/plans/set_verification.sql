-- Providers whose verified flag an admin request sets; the highest seq wins.
WITH r AS (SELECT DISTINCT ON (seq) * FROM directory_requests WHERE action IN ('verify', 'unverify') ORDER BY seq),
ok AS (SELECT r.* FROM r
       JOIN users u ON u.id = r.user_id AND u.is_admin
       JOIN providers p ON p.id = r.provider_id),
last AS (SELECT provider_id, arg_max(action = 'verify', seq) AS v FROM ok GROUP BY provider_id)
SELECT p.id, l.v AS verified, l.v <> p.verified AS changed
FROM last l JOIN providers p ON p.id = l.provider_id
