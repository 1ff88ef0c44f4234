-- The loaded user_engagements after upserting the daily feed by engagement_id, the latest file winning.
WITH s AS (SELECT engagement_id, engaging_user_id, target_article_id, engagement_type, comment_text, CASE WHEN regexp_matches(trim(engagement_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(engagement_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(engagement_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(engagement_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS engagement_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY landed_at DESC, source_file DESC, engaging_user_id DESC NULLS LAST, target_article_id DESC NULLS LAST, engagement_type DESC NULLS LAST, comment_text DESC NULLS LAST, engagement_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY engagement_id) AS versions FROM daily_user_engagements WHERE engagement_id IS NOT NULL) WHERE rn = 1)),
n AS (SELECT engagement_id, engaging_user_id, target_article_id, engagement_type, comment_text, CASE WHEN regexp_matches(trim(engagement_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(engagement_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(engagement_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(engagement_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS engagement_timestamp FROM daily_user_engagements WHERE engagement_id IS NULL)
SELECT s.* FROM user_engagements t JOIN s ON t.engagement_id = s.engagement_id
UNION ALL SELECT t.* FROM user_engagements t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.engagement_id = t.engagement_id)
UNION ALL SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM user_engagements t WHERE t.engagement_id = s.engagement_id)
UNION ALL SELECT * FROM n
