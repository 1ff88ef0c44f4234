-- Daily articles bound to the fact schema.
SELECT article_id, author_id, article_title, CASE WHEN regexp_matches(trim(publish_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(publish_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(publish_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(publish_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS publish_timestamp
FROM daily_user_articles
