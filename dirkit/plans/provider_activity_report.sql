-- Ratings (with their rounded mean) and claims (with approvals) per stored provider and UTC month.
WITH r AS (SELECT provider_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
                  count(*) AS n, sum(score) AS s
           FROM ratings GROUP BY 1, 2),
c AS (SELECT provider_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
             count(*) AS claims, count(*) FILTER (WHERE status = 'approved') AS approved_claims
      FROM claim_requests GROUP BY 1, 2)
SELECT coalesce(r.provider_id, c.provider_id) AS provider_id,
       coalesce(r.month, c.month) AS month,
       coalesce(r.n, 0) AS ratings,
       CASE WHEN r.n > 0 THEN floor((20 * r.s + r.n) / (2 * r.n)) / 10.0 END AS average_score,
       coalesce(c.claims, 0) AS claims,
       coalesce(c.approved_claims, 0) AS approved_claims
FROM r FULL JOIN c ON r.provider_id = c.provider_id AND r.month = c.month
WHERE coalesce(r.provider_id, c.provider_id) IN (SELECT id FROM providers)
