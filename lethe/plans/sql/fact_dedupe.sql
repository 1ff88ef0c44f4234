-- Each distinct row of each fact feed once (NULL equal to NULL), with the rows it stood for.
SELECT 'fact_dms' AS "table", message_id AS key_value, count(*) AS copies FROM direct_messages
GROUP BY message_id, sender_id, recipient_id, message_text, message_timestamp
UNION ALL
SELECT 'fact_tickets', ticket_id, count(*) FROM support_tickets
GROUP BY ticket_id, requester_email, ticket_subject, creation_timestamp
UNION ALL
SELECT 'fact_user_articles', article_id, count(*) FROM user_articles
GROUP BY article_id, author_id, article_title, publish_timestamp
UNION ALL
SELECT 'fact_user_engagement', engagement_id, count(*) FROM user_engagements
GROUP BY engagement_id, engaging_user_id, target_article_id, engagement_type, comment_text, engagement_timestamp
