-- The loaded direct_messages after upserting the daily feed by message_id, the latest file winning.
WITH s AS (SELECT message_id, sender_id, recipient_id, message_text, CASE WHEN regexp_matches(trim(message_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(message_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(message_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(message_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS message_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY landed_at DESC, source_file DESC, sender_id DESC NULLS LAST, recipient_id DESC NULLS LAST, message_text DESC NULLS LAST, message_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY message_id) AS versions FROM daily_direct_messages WHERE message_id IS NOT NULL) WHERE rn = 1)),
n AS (SELECT message_id, sender_id, recipient_id, message_text, CASE WHEN regexp_matches(trim(message_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(message_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(message_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(message_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS message_timestamp FROM daily_direct_messages WHERE message_id IS NULL)
SELECT s.* FROM direct_messages t JOIN s ON t.message_id = s.message_id
UNION ALL SELECT t.* FROM direct_messages t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.message_id = t.message_id)
UNION ALL SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM direct_messages t WHERE t.message_id = s.message_id)
UNION ALL SELECT * FROM n
