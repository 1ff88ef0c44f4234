-- Each arrived daily file: arrival, rows, keys and event-time range.
SELECT 'daily_direct_messages' AS feed, source_file, max(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE message_id IS NULL) AS null_keys, count(DISTINCT message_id) AS distinct_keys, min(CASE WHEN regexp_matches(trim(message_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(message_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(message_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(message_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS min_event, max(CASE WHEN regexp_matches(trim(message_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(message_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(message_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(message_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS max_event FROM daily_direct_messages GROUP BY 1, 2
UNION ALL
SELECT 'daily_support_tickets' AS feed, source_file, max(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE ticket_id IS NULL) AS null_keys, count(DISTINCT ticket_id) AS distinct_keys, min(CASE WHEN regexp_matches(trim(creation_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(creation_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(creation_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(creation_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS min_event, max(CASE WHEN regexp_matches(trim(creation_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(creation_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(creation_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(creation_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS max_event FROM daily_support_tickets GROUP BY 1, 2
UNION ALL
SELECT 'daily_user_articles' AS feed, source_file, max(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE article_id IS NULL) AS null_keys, count(DISTINCT article_id) AS distinct_keys, min(CASE WHEN regexp_matches(trim(publish_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(publish_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(publish_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(publish_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS min_event, max(CASE WHEN regexp_matches(trim(publish_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(publish_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(publish_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(publish_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS max_event FROM daily_user_articles GROUP BY 1, 2
UNION ALL
SELECT 'daily_user_engagements' AS feed, source_file, max(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE engagement_id IS NULL) AS null_keys, count(DISTINCT engagement_id) AS distinct_keys, min(CASE WHEN regexp_matches(trim(engagement_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(engagement_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(engagement_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(engagement_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS min_event, max(CASE WHEN regexp_matches(trim(engagement_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(engagement_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(engagement_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(engagement_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS max_event FROM daily_user_engagements GROUP BY 1, 2
UNION ALL
SELECT 'daily_user_profiles' AS feed, source_file, max(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_keys, count(DISTINCT user_id) AS distinct_keys, min(CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(signup_date), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(signup_date), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(signup_date), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS min_event, max(CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(signup_date), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(signup_date), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(signup_date), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END) AS max_event FROM daily_user_profiles GROUP BY 1, 2
