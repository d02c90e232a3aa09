-- Every rating with the rater's name, numbered newest first per provider.
SELECT r.provider_id, r.id, r.score, r.comment, coalesce(u.username, 'Anonymous') AS username, r.created_at,
       row_number() OVER (PARTITION BY r.provider_id ORDER BY r.created_at DESC, r.id DESC) AS position
FROM ratings r LEFT JOIN users u ON u.id = r.user_id
