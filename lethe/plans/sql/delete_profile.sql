-- The dimension without any version of the user's profile.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid)
SELECT p.*, TIMESTAMP '2025-01-01 00:00:00' AS loadtime, 1 AS is_active
FROM user_profiles p, u WHERE p.user_id IS DISTINCT FROM u.uid
