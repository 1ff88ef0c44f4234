-- Users last active over a year before the run, and the rows each erasure step changes for them.
WITH p AS (SELECT * FROM user_profiles WHERE user_id IS NOT NULL AND trim(user_id) <> '' AND user_id <> 'DELETED'),
em AS (SELECT DISTINCT user_id, email FROM p WHERE email IS NOT NULL),
times AS (SELECT user_id, signup_date AS t FROM p
  UNION ALL SELECT sender_id, message_timestamp FROM direct_messages
  UNION ALL SELECT author_id, publish_timestamp FROM user_articles
  UNION ALL SELECT engaging_user_id, engagement_timestamp FROM user_engagements
  UNION ALL SELECT em.user_id, creation_timestamp FROM support_tickets JOIN em ON requester_email = em.email),
idle AS (SELECT user_id, max(t) AS last_active_at FROM times WHERE user_id IN (SELECT user_id FROM p)
  GROUP BY user_id HAVING max(t) < TIMESTAMP '2025-01-15' - INTERVAL 365 DAY),
holder AS (SELECT email, min(user_id) AS user_id FROM em WHERE user_id IN (SELECT user_id FROM idle) GROUP BY email),
e AS (SELECT engaging_user_id AS u, count(*) AS n FROM user_engagements GROUP BY 1),
a AS (SELECT author_id AS u, count(*) AS n FROM user_articles GROUP BY 1),
t AS (SELECT holder.user_id AS u, count(*) AS n FROM support_tickets JOIN holder ON requester_email = holder.email GROUP BY 1),
s AS (SELECT sender_id AS u, count(*) AS n FROM direct_messages GROUP BY 1),
r AS (SELECT recipient_id AS u, count(*) AS n FROM direct_messages GROUP BY 1),
k AS (SELECT user_id AS u, count(*) AS n FROM p GROUP BY 1)
SELECT user_id, last_active_at, coalesce(e.n, 0) AS engagements, coalesce(a.n, 0) AS articles, coalesce(t.n, 0) AS tickets,
  coalesce(s.n, 0) AS sent, coalesce(r.n, 0) AS received, k.n AS profile_rows
FROM idle LEFT JOIN e ON e.u = user_id LEFT JOIN a ON a.u = user_id LEFT JOIN t ON t.u = user_id
LEFT JOIN s ON s.u = user_id LEFT JOIN r ON r.u = user_id JOIN k ON k.u = user_id
