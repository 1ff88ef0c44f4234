-- Rows repeated in every column, per feed.
SELECT 'direct_messages' AS "table", sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT *, count(*) AS n FROM (SELECT * FROM direct_messages) GROUP BY ALL)
UNION ALL
SELECT 'support_tickets' AS "table", sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT *, count(*) AS n FROM (SELECT * FROM support_tickets) GROUP BY ALL)
UNION ALL
SELECT 'user_articles' AS "table", sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT *, count(*) AS n FROM (SELECT * FROM user_articles) GROUP BY ALL)
UNION ALL
SELECT 'user_engagements' AS "table", sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT *, count(*) AS n FROM (SELECT * FROM user_engagements) GROUP BY ALL)
UNION ALL
SELECT 'user_profiles' AS "table", sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT *, count(*) AS n FROM (SELECT * FROM user_profiles) GROUP BY ALL)
