-- Users and rows per cleaned country name.
SELECT nullif(lower(trim(country)), '') AS country, count(DISTINCT user_id) AS users, count(*) AS rows
FROM user_profiles GROUP BY 1
