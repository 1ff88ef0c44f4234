-- Completion time and age of every runnable request, against a 30-day deadline.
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
q AS (SELECT v.request_seq, v.user_id, e.requested_at,
             (SELECT min(a."timestamp") FROM erasure_audit a WHERE a.target_user_id = v.user_id AND a.action = 'DELETE'
                AND a."table" = 'dim_user_profile' AND a."timestamp" >= e.requested_at) AS completed_at
      FROM v JOIN erasure_requests e USING (request_seq) WHERE v.status NOT LIKE 'rejected%')
SELECT request_seq, user_id, requested_at, completed_at,
       epoch_us(coalesce(completed_at, TIMESTAMP '2025-01-15 00:00:00') - requested_at) / 86400000000.0 AS days_open,
       epoch_us(coalesce(completed_at, TIMESTAMP '2025-01-15 00:00:00') - requested_at) / 86400000000.0 > 30 AS overdue
FROM q
