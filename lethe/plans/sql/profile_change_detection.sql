-- Each daily profile row classified against the loaded profiles.
WITH d AS (SELECT user_id, username, email, CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(signup_date), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(signup_date), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(signup_date), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS signup_date, country, source_file FROM daily_user_profiles)
SELECT d.user_id, d.username, d.source_file,
  CASE WHEN d.user_id IS NULL THEN 'invalid'
       WHEN NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = d.user_id) THEN 'new_user'
       WHEN NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = d.user_id AND p.username IS NOT DISTINCT FROM d.username) THEN 'username_changed'
       WHEN EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = d.user_id AND p.username IS NOT DISTINCT FROM d.username
                    AND p.email IS NOT DISTINCT FROM d.email AND p.signup_date IS NOT DISTINCT FROM d.signup_date
                    AND p.country IS NOT DISTINCT FROM d.country) THEN 'unchanged'
       WHEN NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = d.user_id AND p.username IS NOT DISTINCT FROM d.username
                        AND p.email IS NOT DISTINCT FROM d.email) THEN 'email_changed'
       ELSE 'other_changed' END AS change
FROM d
