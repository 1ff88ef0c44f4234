-- Daily profiles as text, stamped with the daily load time.
SELECT user_id, username, email, signup_date, country, landed_at, source_file,
       TIMESTAMP '2025-01-15 00:00:00' AS loadtime, 1 AS is_active
FROM daily_user_profiles
