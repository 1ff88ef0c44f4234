-- Keys on two or more rows of a fact feed.
SELECT 'direct_messages' AS "table", message_id AS key_value, sum(n) AS rows, count(*) AS variants FROM (SELECT *, count(*) AS n FROM direct_messages WHERE message_id IS NOT NULL GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'support_tickets' AS "table", ticket_id AS key_value, sum(n) AS rows, count(*) AS variants FROM (SELECT *, count(*) AS n FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'user_articles' AS "table", article_id AS key_value, sum(n) AS rows, count(*) AS variants FROM (SELECT *, count(*) AS n FROM user_articles WHERE article_id IS NOT NULL GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'user_engagements' AS "table", engagement_id AS key_value, sum(n) AS rows, count(*) AS variants FROM (SELECT *, count(*) AS n FROM user_engagements WHERE engagement_id IS NOT NULL GROUP BY ALL) GROUP BY 1, 2 HAVING sum(n) >= 2
