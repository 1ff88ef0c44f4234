-- What each daily fact upsert would do: new, changed and unchanged keys, NULL-key rows.
WITH s_messages AS (SELECT message_id, sender_id, recipient_id, message_text, CASE WHEN regexp_matches(trim(message_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(message_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(message_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(message_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS message_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY landed_at DESC, source_file DESC, sender_id DESC NULLS LAST, recipient_id DESC NULLS LAST, message_text DESC NULLS LAST, message_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY message_id) AS versions FROM daily_direct_messages WHERE message_id IS NOT NULL) WHERE rn = 1)),
s_tickets AS (SELECT ticket_id, requester_email, ticket_subject, CASE WHEN regexp_matches(trim(creation_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(creation_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(creation_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(creation_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS creation_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at DESC, source_file DESC, requester_email DESC NULLS LAST, ticket_subject DESC NULLS LAST, creation_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY ticket_id) AS versions FROM daily_support_tickets WHERE ticket_id IS NOT NULL) WHERE rn = 1)),
s_articles AS (SELECT article_id, author_id, article_title, CASE WHEN regexp_matches(trim(publish_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(publish_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(publish_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(publish_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS publish_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY landed_at DESC, source_file DESC, author_id DESC NULLS LAST, article_title DESC NULLS LAST, publish_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY article_id) AS versions FROM daily_user_articles WHERE article_id IS NOT NULL) WHERE rn = 1)),
s_engagements AS (SELECT engagement_id, engaging_user_id, target_article_id, engagement_type, comment_text, CASE WHEN regexp_matches(trim(engagement_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(engagement_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(engagement_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(engagement_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS engagement_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY landed_at DESC, source_file DESC, engaging_user_id DESC NULLS LAST, target_article_id DESC NULLS LAST, engagement_type DESC NULLS LAST, comment_text DESC NULLS LAST, engagement_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY engagement_id) AS versions FROM daily_user_engagements WHERE engagement_id IS NOT NULL) WHERE rn = 1))
SELECT 'daily_direct_messages' AS feed,
  (SELECT count(*) FROM s_messages s WHERE NOT EXISTS (SELECT 1 FROM direct_messages h WHERE h.message_id = s.message_id)) AS new_keys,
  (SELECT count(*) FROM s_messages s WHERE EXISTS (SELECT 1 FROM direct_messages h WHERE h.message_id = s.message_id AND NOT (h.sender_id IS NOT DISTINCT FROM s.sender_id AND h.recipient_id IS NOT DISTINCT FROM s.recipient_id AND h.message_text IS NOT DISTINCT FROM s.message_text AND h.message_timestamp IS NOT DISTINCT FROM s.message_timestamp))) AS changed_keys,
  (SELECT count(*) FROM s_messages s WHERE EXISTS (SELECT 1 FROM direct_messages h WHERE h.message_id = s.message_id)
      AND NOT EXISTS (SELECT 1 FROM direct_messages h WHERE h.message_id = s.message_id AND NOT (h.sender_id IS NOT DISTINCT FROM s.sender_id AND h.recipient_id IS NOT DISTINCT FROM s.recipient_id AND h.message_text IS NOT DISTINCT FROM s.message_text AND h.message_timestamp IS NOT DISTINCT FROM s.message_timestamp))) AS unchanged_keys,
  (SELECT count(*) FROM daily_direct_messages WHERE message_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'daily_support_tickets' AS feed,
  (SELECT count(*) FROM s_tickets s WHERE NOT EXISTS (SELECT 1 FROM support_tickets h WHERE h.ticket_id = s.ticket_id)) AS new_keys,
  (SELECT count(*) FROM s_tickets s WHERE EXISTS (SELECT 1 FROM support_tickets h WHERE h.ticket_id = s.ticket_id AND NOT (h.requester_email IS NOT DISTINCT FROM s.requester_email AND h.ticket_subject IS NOT DISTINCT FROM s.ticket_subject AND h.creation_timestamp IS NOT DISTINCT FROM s.creation_timestamp))) AS changed_keys,
  (SELECT count(*) FROM s_tickets s WHERE EXISTS (SELECT 1 FROM support_tickets h WHERE h.ticket_id = s.ticket_id)
      AND NOT EXISTS (SELECT 1 FROM support_tickets h WHERE h.ticket_id = s.ticket_id AND NOT (h.requester_email IS NOT DISTINCT FROM s.requester_email AND h.ticket_subject IS NOT DISTINCT FROM s.ticket_subject AND h.creation_timestamp IS NOT DISTINCT FROM s.creation_timestamp))) AS unchanged_keys,
  (SELECT count(*) FROM daily_support_tickets WHERE ticket_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'daily_user_articles' AS feed,
  (SELECT count(*) FROM s_articles s WHERE NOT EXISTS (SELECT 1 FROM user_articles h WHERE h.article_id = s.article_id)) AS new_keys,
  (SELECT count(*) FROM s_articles s WHERE EXISTS (SELECT 1 FROM user_articles h WHERE h.article_id = s.article_id AND NOT (h.author_id IS NOT DISTINCT FROM s.author_id AND h.article_title IS NOT DISTINCT FROM s.article_title AND h.publish_timestamp IS NOT DISTINCT FROM s.publish_timestamp))) AS changed_keys,
  (SELECT count(*) FROM s_articles s WHERE EXISTS (SELECT 1 FROM user_articles h WHERE h.article_id = s.article_id)
      AND NOT EXISTS (SELECT 1 FROM user_articles h WHERE h.article_id = s.article_id AND NOT (h.author_id IS NOT DISTINCT FROM s.author_id AND h.article_title IS NOT DISTINCT FROM s.article_title AND h.publish_timestamp IS NOT DISTINCT FROM s.publish_timestamp))) AS unchanged_keys,
  (SELECT count(*) FROM daily_user_articles WHERE article_id IS NULL) AS null_key_rows
UNION ALL
SELECT 'daily_user_engagements' AS feed,
  (SELECT count(*) FROM s_engagements s WHERE NOT EXISTS (SELECT 1 FROM user_engagements h WHERE h.engagement_id = s.engagement_id)) AS new_keys,
  (SELECT count(*) FROM s_engagements s WHERE EXISTS (SELECT 1 FROM user_engagements h WHERE h.engagement_id = s.engagement_id AND NOT (h.engaging_user_id IS NOT DISTINCT FROM s.engaging_user_id AND h.target_article_id IS NOT DISTINCT FROM s.target_article_id AND h.engagement_type IS NOT DISTINCT FROM s.engagement_type AND h.comment_text IS NOT DISTINCT FROM s.comment_text AND h.engagement_timestamp IS NOT DISTINCT FROM s.engagement_timestamp))) AS changed_keys,
  (SELECT count(*) FROM s_engagements s WHERE EXISTS (SELECT 1 FROM user_engagements h WHERE h.engagement_id = s.engagement_id)
      AND NOT EXISTS (SELECT 1 FROM user_engagements h WHERE h.engagement_id = s.engagement_id AND NOT (h.engaging_user_id IS NOT DISTINCT FROM s.engaging_user_id AND h.target_article_id IS NOT DISTINCT FROM s.target_article_id AND h.engagement_type IS NOT DISTINCT FROM s.engagement_type AND h.comment_text IS NOT DISTINCT FROM s.comment_text AND h.engagement_timestamp IS NOT DISTINCT FROM s.engagement_timestamp))) AS unchanged_keys,
  (SELECT count(*) FROM daily_user_engagements WHERE engagement_id IS NULL) AS null_key_rows
