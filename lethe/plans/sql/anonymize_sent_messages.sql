-- Messages the user sent: sender and text tombstoned.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid)
SELECT message_id, CASE WHEN sender_id = u.uid THEN 'DELETED' ELSE sender_id END AS sender_id, recipient_id,
       CASE WHEN sender_id = u.uid THEN 'DELETED' ELSE message_text END AS message_text, message_timestamp
FROM direct_messages, u
