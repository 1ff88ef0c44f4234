-- Rows each erasure step would change for the first accepted request's user.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid),
em AS (SELECT DISTINCT email FROM user_profiles, u WHERE user_id = u.uid AND email IS NOT NULL)
SELECT 1 AS step, 'fact_user_engagement' AS "table", 'UPDATE' AS action, (SELECT count(*) FROM user_engagements, u WHERE engaging_user_id = u.uid) AS rows_affected
UNION ALL SELECT 2, 'fact_user_articles', 'UPDATE', (SELECT count(*) FROM user_articles, u WHERE author_id = u.uid)
UNION ALL SELECT 3, 'fact_tickets', 'UPDATE', (SELECT count(*) FROM support_tickets WHERE requester_email IN (SELECT email FROM em))
UNION ALL SELECT 4, 'fact_dms', 'UPDATE', (SELECT count(*) FROM direct_messages, u WHERE sender_id = u.uid)
UNION ALL SELECT 5, 'fact_dms', 'UPDATE', (SELECT count(*) FROM direct_messages, u WHERE recipient_id = u.uid)
UNION ALL SELECT 6, 'dim_user_profile', 'DELETE', (SELECT count(*) FROM user_profiles, u WHERE user_id = u.uid)
