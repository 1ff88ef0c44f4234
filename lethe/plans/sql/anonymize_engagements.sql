-- Engagements with the user's identity and comments tombstoned.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid)
SELECT engagement_id,
       CASE WHEN engaging_user_id = u.uid THEN 'DELETED' ELSE engaging_user_id END AS engaging_user_id,
       target_article_id, engagement_type,
       CASE WHEN engaging_user_id = u.uid THEN 'DELETED' ELSE comment_text END AS comment_text,
       engagement_timestamp
FROM user_engagements, u
