-- The 100 articles with the most distinct engagers.
SELECT CAST(row_number() OVER (ORDER BY engagers DESC, article_id) AS INTEGER) AS rank, article_id, engagers
FROM (SELECT target_article_id AS article_id, count(DISTINCT engaging_user_id) AS engagers
      FROM user_engagements WHERE target_article_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 100
