-- Salted SHA-256 digests of the emails of users in the audit log.
WITH erased AS (SELECT DISTINCT target_user_id FROM erasure_audit
                WHERE target_user_id IS NOT NULL AND NOT regexp_matches(target_user_id, '^\s*$') AND target_user_id <> 'DELETED')
SELECT DISTINCT e.target_user_id, sha256('lethe-erasure-digest-v1' || p.email) AS email_digest
FROM erased e JOIN user_profiles p ON p.user_id = e.target_user_id WHERE p.email IS NOT NULL
