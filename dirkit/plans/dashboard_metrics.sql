-- Admin totals.
SELECT (SELECT count(*) FROM users) AS total_users,
       (SELECT count(*) FROM providers) AS total_providers,
       (SELECT count(*) FILTER (WHERE verified) FROM providers) AS verified_providers,
       (SELECT count(*) FILTER (WHERE NOT verified OR verified IS NULL) FROM providers) AS pending_providers,
       (SELECT count(*) FILTER (WHERE status = 'pending') FROM claim_requests) AS pending_claim_requests
