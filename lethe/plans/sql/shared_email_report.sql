-- Emails on profiles of several users, with the users and their tickets.
WITH pairs AS (SELECT DISTINCT email, user_id FROM user_profiles WHERE email IS NOT NULL AND user_id IS NOT NULL)
SELECT s.email, s.user_count, s.users,
       (SELECT count(*) FROM support_tickets t WHERE t.requester_email = s.email) AS tickets
FROM (SELECT email, count(*) AS user_count, list_sort(list(user_id)) AS users FROM pairs GROUP BY 1 HAVING count(*) >= 2) s
