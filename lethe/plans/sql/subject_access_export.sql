-- Everything held about the first accepted request's user, one row per column of each linked row.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid),
em AS (SELECT DISTINCT email FROM user_profiles, u WHERE user_id = u.uid AND email IS NOT NULL),
eng AS (SELECT DISTINCT x.* FROM user_engagements x, u WHERE x.engaging_user_id = u.uid),
art AS (SELECT DISTINCT x.* FROM user_articles x, u WHERE x.author_id = u.uid),
tix AS (SELECT DISTINCT * FROM support_tickets WHERE requester_email IN (SELECT email FROM em)),
dms AS (SELECT DISTINCT x.* FROM direct_messages x, u WHERE x.sender_id = u.uid OR x.recipient_id = u.uid),
prof AS (SELECT DISTINCT x.* FROM user_profiles x, u WHERE x.user_id = u.uid)
SELECT 'fact_user_engagement' AS "table", engagement_id AS row_key, 'engagement_id' AS "column", engagement_id AS value FROM eng
UNION ALL SELECT 'fact_user_engagement' AS "table", engagement_id AS row_key, 'engaging_user_id' AS "column", engaging_user_id AS value FROM eng
UNION ALL SELECT 'fact_user_engagement' AS "table", engagement_id AS row_key, 'target_article_id' AS "column", target_article_id AS value FROM eng
UNION ALL SELECT 'fact_user_engagement' AS "table", engagement_id AS row_key, 'engagement_type' AS "column", engagement_type AS value FROM eng
UNION ALL SELECT 'fact_user_engagement' AS "table", engagement_id AS row_key, 'comment_text' AS "column", comment_text AS value FROM eng
UNION ALL SELECT 'fact_user_engagement' AS "table", engagement_id AS row_key, 'engagement_timestamp' AS "column", strftime(engagement_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS value FROM eng
UNION ALL SELECT 'fact_user_articles' AS "table", article_id AS row_key, 'article_id' AS "column", article_id AS value FROM art
UNION ALL SELECT 'fact_user_articles' AS "table", article_id AS row_key, 'author_id' AS "column", author_id AS value FROM art
UNION ALL SELECT 'fact_user_articles' AS "table", article_id AS row_key, 'article_title' AS "column", article_title AS value FROM art
UNION ALL SELECT 'fact_user_articles' AS "table", article_id AS row_key, 'publish_timestamp' AS "column", strftime(publish_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS value FROM art
UNION ALL SELECT 'fact_tickets' AS "table", ticket_id AS row_key, 'ticket_id' AS "column", ticket_id AS value FROM tix
UNION ALL SELECT 'fact_tickets' AS "table", ticket_id AS row_key, 'requester_email' AS "column", requester_email AS value FROM tix
UNION ALL SELECT 'fact_tickets' AS "table", ticket_id AS row_key, 'ticket_subject' AS "column", ticket_subject AS value FROM tix
UNION ALL SELECT 'fact_tickets' AS "table", ticket_id AS row_key, 'creation_timestamp' AS "column", strftime(creation_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS value FROM tix
UNION ALL SELECT 'fact_dms' AS "table", message_id AS row_key, 'message_id' AS "column", message_id AS value FROM dms
UNION ALL SELECT 'fact_dms' AS "table", message_id AS row_key, 'sender_id' AS "column", sender_id AS value FROM dms
UNION ALL SELECT 'fact_dms' AS "table", message_id AS row_key, 'recipient_id' AS "column", recipient_id AS value FROM dms
UNION ALL SELECT 'fact_dms' AS "table", message_id AS row_key, 'message_text' AS "column", message_text AS value FROM dms
UNION ALL SELECT 'fact_dms' AS "table", message_id AS row_key, 'message_timestamp' AS "column", strftime(message_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS value FROM dms
UNION ALL SELECT 'dim_user_profile' AS "table", user_id AS row_key, 'user_id' AS "column", user_id AS value FROM prof
UNION ALL SELECT 'dim_user_profile' AS "table", user_id AS row_key, 'username' AS "column", username AS value FROM prof
UNION ALL SELECT 'dim_user_profile' AS "table", user_id AS row_key, 'email' AS "column", email AS value FROM prof
UNION ALL SELECT 'dim_user_profile' AS "table", user_id AS row_key, 'signup_date' AS "column", strftime(signup_date, '%Y-%m-%d %H:%M:%S.%f') AS value FROM prof
UNION ALL SELECT 'dim_user_profile' AS "table", user_id AS row_key, 'country' AS "column", country AS value FROM prof
