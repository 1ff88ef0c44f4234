-- Audited users and whether their erasure reached profile deletion.
SELECT target_user_id, count(*) AS audit_rows, min("timestamp") AS first_at, max("timestamp") AS last_at,
       bool_or(action = 'DELETE' AND "table" = 'dim_user_profile') AS completed
FROM erasure_audit WHERE target_user_id IS NOT NULL GROUP BY 1
