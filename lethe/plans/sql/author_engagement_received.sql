-- What each author receives from engagements on their articles.
WITH au AS (SELECT DISTINCT article_id, author_id FROM user_articles WHERE article_id IS NOT NULL AND author_id IS NOT NULL),
     e AS (SELECT DISTINCT * FROM user_engagements WHERE target_article_id IS NOT NULL),
     j AS (SELECT au.author_id, e.engaging_user_id FROM au JOIN e ON e.target_article_id = au.article_id)
SELECT a.author_id, a.articles, coalesce(r.engagements, 0) AS engagements,
       coalesce(r.engagers, 0) AS engagers, coalesce(r.self, 0) AS self
FROM (SELECT author_id, count(*) AS articles FROM au GROUP BY 1) a
LEFT JOIN (SELECT author_id, count(*) AS engagements, count(DISTINCT engaging_user_id) AS engagers,
                  count(*) FILTER (WHERE engaging_user_id = author_id) AS self
           FROM j GROUP BY 1) r USING (author_id)
