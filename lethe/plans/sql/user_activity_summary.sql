-- First and last activity, active days and actions per user.
WITH ev AS (
  SELECT sender_id AS user_id, message_timestamp AS ts FROM direct_messages
  UNION ALL SELECT author_id, publish_timestamp FROM user_articles
  UNION ALL SELECT engaging_user_id, engagement_timestamp FROM user_engagements)
SELECT user_id, min(ts) AS first_at, max(ts) AS last_at, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       count(*) AS actions
FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL AND user_id <> 'DELETED'
GROUP BY 1
