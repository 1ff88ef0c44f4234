-- Fact references to user ids no profile has.
WITH refs AS (
  SELECT 'direct_messages' AS "table", 'sender_id' AS "column", sender_id AS user_ref FROM direct_messages
  UNION ALL SELECT 'direct_messages', 'recipient_id', recipient_id FROM direct_messages
  UNION ALL SELECT 'user_articles', 'author_id', author_id FROM user_articles
  UNION ALL SELECT 'user_engagements', 'engaging_user_id', engaging_user_id FROM user_engagements)
SELECT "table", "column", user_ref, count(*) AS rows FROM refs
WHERE user_ref IS NOT NULL AND user_ref NOT IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL)
GROUP BY ALL
