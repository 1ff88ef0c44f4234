-- Sessions per user: a gap of more than 30 minutes starts a new one.
WITH ev AS (SELECT engaging_user_id AS user_id, engagement_timestamp AS ts
            FROM (SELECT DISTINCT * FROM user_engagements WHERE engaging_user_id IS NOT NULL AND engagement_timestamp IS NOT NULL)),
g AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT user_id, ts, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM s GROUP BY user_id, sid
