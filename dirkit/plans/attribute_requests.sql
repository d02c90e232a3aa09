-- Every request labeled with who made it, through its session token.
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, token FROM directory_requests ORDER BY seq),
j AS (SELECT r.seq, r.ts, r.token, s.user_id AS su, s.created_at AS sc, s.expires_at AS se, u.is_admin
      FROM r
      LEFT JOIN auth_sessions s ON r.token IS NOT NULL AND r.token <> '' AND s.token_hash = sha256(r.token)
      LEFT JOIN users u ON u.id = s.user_id),
l AS (SELECT seq, su,
             CASE WHEN token IS NULL OR token = '' THEN 'no_token'
                  WHEN sc IS NULL OR sc > ts THEN 'unknown_session'
                  WHEN se <= ts THEN 'expired'
                  WHEN is_admin IS NULL THEN 'missing_account'
                  WHEN is_admin THEN 'admin' ELSE 'user' END AS label
      FROM j)
SELECT seq, CASE WHEN label IN ('missing_account', 'admin', 'user') THEN su END AS session_user_id, label FROM l
