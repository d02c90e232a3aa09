-- Pending claims newest first with provider name and claimant.
SELECT c.id, c.provider_id, p.business_name AS provider_name, c.user_id, u.username, u.email, c.status,
       c.created_at, row_number() OVER (ORDER BY c.created_at DESC, c.id DESC) AS position
FROM claim_requests c
LEFT JOIN providers p ON p.id = c.provider_id
LEFT JOIN users u ON u.id = c.user_id
WHERE c.status = 'pending'
