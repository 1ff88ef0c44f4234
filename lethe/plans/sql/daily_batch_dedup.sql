-- One row per daily feed and key: the winning file and the number of rows sent.
SELECT 'daily_direct_messages' AS feed, message_id AS key_value, source_file, landed_at, versions FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY landed_at DESC, source_file DESC, sender_id DESC NULLS LAST, recipient_id DESC NULLS LAST, message_text DESC NULLS LAST, message_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY message_id) AS versions FROM daily_direct_messages WHERE message_id IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'daily_support_tickets' AS feed, ticket_id AS key_value, source_file, landed_at, versions FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at DESC, source_file DESC, requester_email DESC NULLS LAST, ticket_subject DESC NULLS LAST, creation_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY ticket_id) AS versions FROM daily_support_tickets WHERE ticket_id IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'daily_user_articles' AS feed, article_id AS key_value, source_file, landed_at, versions FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY landed_at DESC, source_file DESC, author_id DESC NULLS LAST, article_title DESC NULLS LAST, publish_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY article_id) AS versions FROM daily_user_articles WHERE article_id IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'daily_user_engagements' AS feed, engagement_id AS key_value, source_file, landed_at, versions FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY landed_at DESC, source_file DESC, engaging_user_id DESC NULLS LAST, target_article_id DESC NULLS LAST, engagement_type DESC NULLS LAST, comment_text DESC NULLS LAST, engagement_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY engagement_id) AS versions FROM daily_user_engagements WHERE engagement_id IS NOT NULL) WHERE rn = 1)
UNION ALL
SELECT 'daily_user_profiles' AS feed, user_id AS key_value, source_file, landed_at, versions FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, source_file DESC, username DESC NULLS LAST, email DESC NULLS LAST, signup_date DESC NULLS LAST, country DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY user_id) AS versions FROM daily_user_profiles WHERE user_id IS NOT NULL) WHERE rn = 1)
