-- Daily engagements bound to the fact schema.
SELECT engagement_id, engaging_user_id, target_article_id, engagement_type, comment_text,
       CASE WHEN regexp_matches(trim(engagement_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(engagement_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(engagement_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(engagement_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS engagement_timestamp
FROM daily_user_engagements
