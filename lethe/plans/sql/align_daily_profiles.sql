-- Daily profiles with signup_date parsed, arrival columns kept.
SELECT user_id, username, email, CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(signup_date), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(signup_date), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(signup_date), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS signup_date, country, landed_at, source_file
FROM daily_user_profiles
