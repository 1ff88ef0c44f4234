-- Daily messages bound to the fact schema, event time parsed from text.
SELECT message_id, sender_id, recipient_id, message_text, CASE WHEN regexp_matches(trim(message_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(message_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(message_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(message_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS message_timestamp
FROM daily_direct_messages
