-- Users with several distinct profile rows after a reload.
SELECT user_id, sum(n) AS rows, count(*) AS distinct_rows, count(DISTINCT email) AS emails,
       count(DISTINCT username) AS usernames
FROM (SELECT user_id, username, email, signup_date, country, count(*) AS n FROM user_profiles
      WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING count(*) >= 2
