-- Fact identities that match a profile value only after trimming and lower-casing, with that value if it is the only one.
WITH v AS (
  SELECT 'fact_dms' AS "table", message_id AS row_key, 'sender_id' AS "column", sender_id AS old_value, 'id' AS kind FROM direct_messages
  UNION ALL SELECT 'fact_dms', message_id, 'recipient_id', recipient_id, 'id' FROM direct_messages
  UNION ALL SELECT 'fact_user_articles', article_id, 'author_id', author_id, 'id' FROM user_articles
  UNION ALL SELECT 'fact_user_engagement', engagement_id, 'engaging_user_id', engaging_user_id, 'id' FROM user_engagements
  UNION ALL SELECT 'fact_tickets', ticket_id, 'requester_email', requester_email, 'email' FROM support_tickets),
p AS (SELECT DISTINCT 'id' AS kind, user_id AS val FROM user_profiles WHERE user_id IS NOT NULL
      UNION SELECT DISTINCT 'email', email FROM user_profiles WHERE email IS NOT NULL),
c AS (SELECT kind, lower(regexp_replace(val, '^\s+|\s+$', '', 'g')) AS nf, CASE WHEN count(*) = 1 THEN min(val) END AS new_value FROM p GROUP BY 1, 2)
SELECT v."table", v.row_key, v."column", v.old_value, c.new_value
FROM v JOIN c ON c.kind = v.kind AND c.nf = lower(regexp_replace(v.old_value, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.kind = v.kind AND p.val = v.old_value)
