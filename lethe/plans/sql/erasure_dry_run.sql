-- Six independent step counts for every runnable request on the loaded tables.
WITH v AS (WITH r AS (SELECT request_seq, user_id,
                  CASE WHEN user_id IS NULL THEN 'rejected_null'
                       WHEN regexp_matches(user_id, '^\s*$') THEN 'rejected_blank'
                       WHEN user_id = 'DELETED' THEN 'rejected_tombstone' END AS rej
           FROM erasure_requests)
SELECT request_seq, user_id,
       CASE WHEN rej IS NOT NULL THEN rej
            WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.rej IS NULL AND r2.user_id = r.user_id AND r2.request_seq < r.request_seq) THEN 'duplicate'
            WHEN NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = r.user_id) THEN 'unknown'
            ELSE 'accepted' END AS status
FROM r
),
r AS (SELECT request_seq, user_id FROM v WHERE status NOT LIKE 'rejected%'),
em AS (SELECT DISTINCT user_id, email FROM user_profiles WHERE email IS NOT NULL)
SELECT request_seq, user_id, 1 AS step, 'fact_user_engagement' AS "table", 'UPDATE' AS action,
       (SELECT count(*) FROM user_engagements x WHERE x.engaging_user_id = r.user_id) AS rows_affected FROM r
UNION ALL SELECT request_seq, user_id, 2, 'fact_user_articles', 'UPDATE', (SELECT count(*) FROM user_articles x WHERE x.author_id = r.user_id) FROM r
UNION ALL SELECT request_seq, user_id, 3, 'fact_tickets', 'UPDATE',
       (SELECT count(*) FROM support_tickets x JOIN em ON x.requester_email = em.email WHERE em.user_id = r.user_id) FROM r
UNION ALL SELECT request_seq, user_id, 4, 'fact_dms', 'UPDATE', (SELECT count(*) FROM direct_messages x WHERE x.sender_id = r.user_id) FROM r
UNION ALL SELECT request_seq, user_id, 5, 'fact_dms', 'UPDATE', (SELECT count(*) FROM direct_messages x WHERE x.recipient_id = r.user_id) FROM r
UNION ALL SELECT request_seq, user_id, 6, 'dim_user_profile', 'DELETE', (SELECT count(*) FROM user_profiles x WHERE x.user_id = r.user_id) FROM r
