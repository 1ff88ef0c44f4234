-- Engagements per day and cleaned type, repeats counted once.
SELECT CAST(engagement_timestamp AS DATE) AS day, lower(trim(engagement_type)) AS type,
       count(*) AS engagements, count(DISTINCT engaging_user_id) AS users
FROM (SELECT DISTINCT * FROM user_engagements WHERE engagement_timestamp IS NOT NULL)
GROUP BY ALL
