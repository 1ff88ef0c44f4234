-- The loaded user_articles after upserting the daily feed by article_id, the latest file winning.
WITH s AS (SELECT article_id, author_id, article_title, CASE WHEN regexp_matches(trim(publish_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(publish_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(publish_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(publish_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS publish_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY landed_at DESC, source_file DESC, author_id DESC NULLS LAST, article_title DESC NULLS LAST, publish_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY article_id) AS versions FROM daily_user_articles WHERE article_id IS NOT NULL) WHERE rn = 1)),
n AS (SELECT article_id, author_id, article_title, CASE WHEN regexp_matches(trim(publish_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(publish_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(publish_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(publish_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS publish_timestamp FROM daily_user_articles WHERE article_id IS NULL)
SELECT s.* FROM user_articles t JOIN s ON t.article_id = s.article_id
UNION ALL SELECT t.* FROM user_articles t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.article_id = t.article_id)
UNION ALL SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM user_articles t WHERE t.article_id = s.article_id)
UNION ALL SELECT * FROM n
