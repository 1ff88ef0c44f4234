-- Keys sent more than once in a daily fact feed.
SELECT 'daily_direct_messages' AS feed, d.message_id AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT message_id, sender_id, recipient_id, message_text, message_timestamp FROM daily_direct_messages x WHERE x.message_id = d.message_id)) AS versions,
       count(DISTINCT source_file) AS files,
       EXISTS (SELECT 1 FROM direct_messages h WHERE h.message_id = d.message_id) AS matches_loaded
FROM daily_direct_messages d WHERE d.message_id IS NOT NULL GROUP BY d.message_id HAVING count(*) >= 2
UNION ALL
SELECT 'daily_support_tickets' AS feed, d.ticket_id AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT ticket_id, requester_email, ticket_subject, creation_timestamp FROM daily_support_tickets x WHERE x.ticket_id = d.ticket_id)) AS versions,
       count(DISTINCT source_file) AS files,
       EXISTS (SELECT 1 FROM support_tickets h WHERE h.ticket_id = d.ticket_id) AS matches_loaded
FROM daily_support_tickets d WHERE d.ticket_id IS NOT NULL GROUP BY d.ticket_id HAVING count(*) >= 2
UNION ALL
SELECT 'daily_user_articles' AS feed, d.article_id AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT article_id, author_id, article_title, publish_timestamp FROM daily_user_articles x WHERE x.article_id = d.article_id)) AS versions,
       count(DISTINCT source_file) AS files,
       EXISTS (SELECT 1 FROM user_articles h WHERE h.article_id = d.article_id) AS matches_loaded
FROM daily_user_articles d WHERE d.article_id IS NOT NULL GROUP BY d.article_id HAVING count(*) >= 2
UNION ALL
SELECT 'daily_user_engagements' AS feed, d.engagement_id AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT engagement_id, engaging_user_id, target_article_id, engagement_type, comment_text, engagement_timestamp FROM daily_user_engagements x WHERE x.engagement_id = d.engagement_id)) AS versions,
       count(DISTINCT source_file) AS files,
       EXISTS (SELECT 1 FROM user_engagements h WHERE h.engagement_id = d.engagement_id) AS matches_loaded
FROM daily_user_engagements d WHERE d.engagement_id IS NOT NULL GROUP BY d.engagement_id HAVING count(*) >= 2
