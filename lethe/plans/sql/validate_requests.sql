-- Status of every erasure request, first rule that applies.
WITH r AS (SELECT request_seq, user_id,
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
