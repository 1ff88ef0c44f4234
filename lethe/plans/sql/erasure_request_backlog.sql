-- Requests per month: arrived, rejected, completed and open.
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
q AS (SELECT v.status, e.requested_at,
             EXISTS (SELECT 1 FROM erasure_audit a WHERE a.target_user_id = v.user_id AND a.action = 'DELETE'
                     AND a."table" = 'dim_user_profile' AND a."timestamp" >= e.requested_at) AS done
      FROM v JOIN erasure_requests e USING (request_seq))
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month, count(*) AS requests,
       count(*) FILTER (WHERE status LIKE 'rejected%') AS rejected,
       count(*) FILTER (WHERE status NOT LIKE 'rejected%' AND done) AS completed,
       count(*) - count(*) FILTER (WHERE status LIKE 'rejected%') - count(*) FILTER (WHERE status NOT LIKE 'rejected%' AND done) AS open
FROM q GROUP BY 1
