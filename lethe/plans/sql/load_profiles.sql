-- Profiles stamped as active versions at the load time.
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS loadtime, 1 AS is_active FROM user_profiles
