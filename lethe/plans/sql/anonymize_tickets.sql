-- Tickets from any of the user's profile emails tombstoned.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid),
em AS (SELECT DISTINCT email FROM user_profiles, u WHERE user_id = u.uid AND email IS NOT NULL)
SELECT ticket_id,
       CASE WHEN requester_email IN (SELECT email FROM em) THEN 'DELETED' ELSE requester_email END AS requester_email,
       CASE WHEN requester_email IN (SELECT email FROM em) THEN 'DELETED' ELSE ticket_subject END AS ticket_subject,
       creation_timestamp
FROM support_tickets
