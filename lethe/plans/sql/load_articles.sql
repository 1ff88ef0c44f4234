-- The historical feed, every row as it is.
SELECT * FROM user_articles
