-- The dimension after the version merge of the daily profiles (L0 = 2025-01-01, L1 = 2025-01-15).
WITH t AS (SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS loadtime, 1 AS is_active FROM user_profiles),
s AS (SELECT user_id, username, email, CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(signup_date), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(signup_date), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(signup_date), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS signup_date, country, TIMESTAMP '2025-01-15 00:00:00' AS loadtime, 1 AS is_active FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, username ORDER BY landed_at DESC, source_file DESC, email DESC NULLS LAST, signup_date DESC NULLS LAST, country DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY user_id, username) AS versions FROM daily_user_profiles WHERE user_id IS NOT NULL AND username IS NOT NULL) WHERE rn = 1)),
loose AS (SELECT user_id, username, email, CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(signup_date), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(signup_date), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(signup_date), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS signup_date, country, TIMESTAMP '2025-01-15 00:00:00' AS loadtime, 1 AS is_active FROM daily_user_profiles
          WHERE user_id IS NULL OR username IS NULL)
SELECT t.user_id, t.username, t.email, t.signup_date, t.country, t.loadtime,
       CASE WHEN t.is_active = 1 AND EXISTS (SELECT 1 FROM s WHERE s.user_id = t.user_id AND s.username = t.username
                                             AND s.loadtime > t.loadtime) THEN 0 ELSE t.is_active END AS is_active
FROM t
UNION ALL SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = s.user_id AND t.username = s.username AND t.is_active = 1)
UNION ALL SELECT * FROM loose
