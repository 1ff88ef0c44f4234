-- Requested users' emails and @-names found inside free text, ignoring case; the smallest hit per text.
WITH r AS (SELECT request_seq, user_id,
                  CASE WHEN user_id IS NULL THEN 'rejected_null'
                       WHEN regexp_matches(user_id, '^\s*$') THEN 'rejected_blank'
                       WHEN user_id = 'DELETED' THEN 'rejected_tombstone' END AS rej
           FROM erasure_requests),
v AS (SELECT request_seq, user_id,
       CASE WHEN rej IS NOT NULL THEN rej
            WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.rej IS NULL AND r2.user_id = r.user_id AND r2.request_seq < r.request_seq) THEN 'duplicate'
            WHEN NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = r.user_id) THEN 'unknown'
            ELSE 'accepted' END AS status FROM r),
u AS (SELECT DISTINCT user_id FROM v WHERE status='accepted'),
ident AS (SELECT DISTINCT p.user_id, p.email AS identifier FROM user_profiles p JOIN u USING (user_id) WHERE p.email IS NOT NULL
          UNION SELECT DISTINCT p.user_id, '@' || p.username FROM user_profiles p JOIN u USING (user_id) WHERE p.username IS NOT NULL),
t AS (SELECT 'fact_dms' AS tbl, message_id AS row_key, 'message_text' AS col, message_text AS txt FROM direct_messages WHERE message_text IS NOT NULL
      UNION ALL SELECT 'fact_user_engagement', engagement_id, 'comment_text', comment_text FROM user_engagements WHERE comment_text IS NOT NULL
      UNION ALL SELECT 'fact_user_articles', article_id, 'article_title', article_title FROM user_articles WHERE article_title IS NOT NULL
      UNION ALL SELECT 'fact_tickets', ticket_id, 'ticket_subject', ticket_subject FROM support_tickets WHERE ticket_subject IS NOT NULL)
SELECT i.user_id, t.tbl AS "table", t.row_key, t.col AS "column", min(i.identifier) AS matched FROM t JOIN ident i ON contains(lower(t.txt), lower(i.identifier))
GROUP BY ALL
