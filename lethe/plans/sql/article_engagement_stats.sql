-- Per engaged article: counts by type, engagers, existence and author.
WITH e AS (SELECT DISTINCT * FROM user_engagements WHERE target_article_id IS NOT NULL),
     a AS (SELECT article_id, min(author_id) AS author_id FROM user_articles WHERE article_id IS NOT NULL GROUP BY 1)
SELECT e.target_article_id AS article_id,
       count(*) FILTER (WHERE lower(trim(engagement_type)) = 'like') AS likes,
       count(*) FILTER (WHERE lower(trim(engagement_type)) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(engagement_type)) = 'comment') AS comments,
       count(*) FILTER (WHERE lower(trim(engagement_type)) = 'share') AS shares,
       count(*) FILTER (WHERE lower(trim(engagement_type)) = 'repost') AS reposts,
       count(*) FILTER (WHERE lower(trim(engagement_type)) IS NULL
                        OR lower(trim(engagement_type)) NOT IN ('like','view','comment','share','repost')) AS other,
       count(DISTINCT engaging_user_id) AS engagers,
       bool_or(a.article_id IS NOT NULL) AS "exists",
       min(a.author_id) AS author_id
FROM e LEFT JOIN a ON e.target_article_id = a.article_id
GROUP BY 1
