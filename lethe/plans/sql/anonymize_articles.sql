-- Articles with the user's authorship and titles tombstoned.
WITH u AS (SELECT (SELECT r.user_id FROM erasure_requests r WHERE r.user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL) AND NOT regexp_matches(r.user_id, '^\s*$') AND r.user_id <> 'DELETED' ORDER BY r.request_seq LIMIT 1) AS uid)
SELECT article_id, CASE WHEN author_id = u.uid THEN 'DELETED' ELSE author_id END AS author_id,
       CASE WHEN author_id = u.uid THEN 'DELETED' ELSE article_title END AS article_title, publish_timestamp
FROM user_articles, u
