-- The data tables with ids and emails hashed, free text removed, and times and places made coarse.
WITH p AS (SELECT *, nullif(lower(trim(country)), '') AS place, strftime(signup_date, '%Y-01-01') AS since FROM user_profiles),
g AS (SELECT place, since, count(DISTINCT user_id) >= 5 AS shared FROM p GROUP BY ALL)
SELECT 'fact_dms' AS "table", [CASE WHEN message_id = 'DELETED' THEN message_id ELSE sha256('release-1' || message_id) END, CASE WHEN sender_id = 'DELETED' THEN sender_id ELSE sha256('release-1' || sender_id) END, CASE WHEN recipient_id = 'DELETED' THEN recipient_id ELSE sha256('release-1' || recipient_id) END, CASE WHEN message_text IS NOT NULL THEN 'DELETED' END, strftime(message_timestamp, '%Y-%m-%d')] AS "values" FROM direct_messages
UNION ALL SELECT 'fact_tickets', [CASE WHEN ticket_id = 'DELETED' THEN ticket_id ELSE sha256('release-1' || ticket_id) END, CASE WHEN requester_email = 'DELETED' THEN requester_email ELSE sha256('release-1' || requester_email) END, CASE WHEN ticket_subject IS NOT NULL THEN 'DELETED' END, strftime(creation_timestamp, '%Y-%m-%d')] FROM support_tickets
UNION ALL SELECT 'fact_user_articles', [CASE WHEN article_id = 'DELETED' THEN article_id ELSE sha256('release-1' || article_id) END, CASE WHEN author_id = 'DELETED' THEN author_id ELSE sha256('release-1' || author_id) END, CASE WHEN article_title IS NOT NULL THEN 'DELETED' END, strftime(publish_timestamp, '%Y-%m-%d')] FROM user_articles
UNION ALL SELECT 'fact_user_engagement', [CASE WHEN engagement_id = 'DELETED' THEN engagement_id ELSE sha256('release-1' || engagement_id) END, CASE WHEN engaging_user_id = 'DELETED' THEN engaging_user_id ELSE sha256('release-1' || engaging_user_id) END, CASE WHEN target_article_id = 'DELETED' THEN target_article_id ELSE sha256('release-1' || target_article_id) END, engagement_type, CASE WHEN comment_text IS NOT NULL THEN 'DELETED' END, strftime(engagement_timestamp, '%Y-%m-%d')] FROM user_engagements
UNION ALL SELECT 'dim_user_profile', [CASE WHEN user_id = 'DELETED' THEN user_id ELSE sha256('release-1' || user_id) END, CASE WHEN username IS NOT NULL THEN 'DELETED' END, CASE WHEN email = 'DELETED' THEN email ELSE sha256('release-1' || email) END, CASE WHEN shared THEN p.since END, CASE WHEN shared THEN p.place END]
FROM p JOIN g ON p.place IS NOT DISTINCT FROM g.place AND p.since IS NOT DISTINCT FROM g.since
