-- Identifiers equal to a profile value only after trimming and lower-casing.
WITH v AS (
  SELECT 'direct_messages' AS "table", 'sender_id' AS "column", sender_id AS raw_value, 'id' AS kind FROM direct_messages
  UNION ALL SELECT 'direct_messages', 'recipient_id', recipient_id, 'id' FROM direct_messages
  UNION ALL SELECT 'user_articles', 'author_id', author_id, 'id' FROM user_articles
  UNION ALL SELECT 'user_engagements', 'engaging_user_id', engaging_user_id, 'id' FROM user_engagements
  UNION ALL SELECT 'erasure_requests', 'user_id', user_id, 'id' FROM erasure_requests
  UNION ALL SELECT 'support_tickets', 'requester_email', requester_email, 'email' FROM support_tickets),
p AS (SELECT DISTINCT 'id' AS kind, user_id AS val FROM user_profiles WHERE user_id IS NOT NULL
      UNION SELECT DISTINCT 'email', email FROM user_profiles WHERE email IS NOT NULL),
c AS (SELECT kind, lower(regexp_replace(val, '^\s+|\s+$', '', 'g')) AS nf, min(val) AS canonical FROM p GROUP BY 1, 2),
agg AS (SELECT "table", "column", raw_value, kind, count(*) AS rows FROM v WHERE raw_value IS NOT NULL GROUP BY ALL)
SELECT a."table", a."column", a.raw_value, c.canonical, a.rows
FROM agg a JOIN c ON c.kind = a.kind AND c.nf = lower(regexp_replace(a.raw_value, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.kind = a.kind AND p.val = a.raw_value)
