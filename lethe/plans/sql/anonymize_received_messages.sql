-- Messages the user received: only the recipient tombstoned.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid)
SELECT message_id, sender_id, CASE WHEN recipient_id = u.uid THEN 'DELETED' ELSE recipient_id END AS recipient_id,
       message_text, message_timestamp
FROM direct_messages, u
