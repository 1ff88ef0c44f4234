-- Rows each erasure step would touch, for every profile user.
WITH users AS (SELECT DISTINCT user_id FROM user_profiles WHERE user_id IS NOT NULL),
em AS (SELECT DISTINCT user_id, email FROM user_profiles WHERE user_id IS NOT NULL AND email IS NOT NULL)
SELECT u.user_id,
  (SELECT count(*) FROM user_engagements e WHERE e.engaging_user_id = u.user_id) AS engagements,
  (SELECT count(*) FROM user_articles a WHERE a.author_id = u.user_id) AS articles,
  (SELECT count(*) FROM support_tickets t JOIN em ON t.requester_email = em.email WHERE em.user_id = u.user_id) AS tickets,
  (SELECT count(*) FROM direct_messages m WHERE m.sender_id = u.user_id) AS sent,
  (SELECT count(*) FROM direct_messages m WHERE m.recipient_id = u.user_id) AS received,
  (SELECT count(*) FROM user_profiles p WHERE p.user_id = u.user_id) AS profile_rows
FROM users u
