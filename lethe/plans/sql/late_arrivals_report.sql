-- Rows per feed and landing day that arrive more than 24 hours late.
SELECT 'daily_direct_messages' AS feed, CAST(landed_at AS DATE) AS landing_date, count(*) AS rows, count(ev) AS timed_rows, count(*) FILTER (WHERE ev < CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - INTERVAL 24 HOUR) AS late_rows, max(epoch_us(CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - ev) / 3600000000.0) AS max_late_hours FROM (SELECT landed_at, CASE WHEN regexp_matches(trim(message_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(message_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(message_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(message_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS ev FROM daily_direct_messages) GROUP BY 1, 2
UNION ALL
SELECT 'daily_support_tickets' AS feed, CAST(landed_at AS DATE) AS landing_date, count(*) AS rows, count(ev) AS timed_rows, count(*) FILTER (WHERE ev < CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - INTERVAL 24 HOUR) AS late_rows, max(epoch_us(CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - ev) / 3600000000.0) AS max_late_hours FROM (SELECT landed_at, CASE WHEN regexp_matches(trim(creation_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(creation_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(creation_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(creation_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS ev FROM daily_support_tickets) GROUP BY 1, 2
UNION ALL
SELECT 'daily_user_articles' AS feed, CAST(landed_at AS DATE) AS landing_date, count(*) AS rows, count(ev) AS timed_rows, count(*) FILTER (WHERE ev < CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - INTERVAL 24 HOUR) AS late_rows, max(epoch_us(CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - ev) / 3600000000.0) AS max_late_hours FROM (SELECT landed_at, CASE WHEN regexp_matches(trim(publish_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(publish_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(publish_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(publish_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS ev FROM daily_user_articles) GROUP BY 1, 2
UNION ALL
SELECT 'daily_user_engagements' AS feed, CAST(landed_at AS DATE) AS landing_date, count(*) AS rows, count(ev) AS timed_rows, count(*) FILTER (WHERE ev < CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - INTERVAL 24 HOUR) AS late_rows, max(epoch_us(CAST(CAST(landed_at AS DATE) AS TIMESTAMP) - ev) / 3600000000.0) AS max_late_hours FROM (SELECT landed_at, CASE WHEN regexp_matches(trim(engagement_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(engagement_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(engagement_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(engagement_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS ev FROM daily_user_engagements) GROUP BY 1, 2
