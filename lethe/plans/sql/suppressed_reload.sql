-- Rows per table after a reload without the people erased before, and the feed rows it changed or dropped.
WITH e AS (SELECT DISTINCT target_user_id AS user_id FROM erasure_audit
           WHERE target_user_id IS NOT NULL AND NOT regexp_matches(target_user_id, '^\s*$') AND target_user_id <> 'DELETED'),
em AS (SELECT DISTINCT email FROM user_profiles WHERE email IS NOT NULL AND user_id IN (SELECT user_id FROM e)),
r AS (SELECT 'fact_dms' AS "table", count(*) AS row_count, count(*) FILTER (WHERE sender_id IN (SELECT user_id FROM e) OR recipient_id IN (SELECT user_id FROM e)) AS suppressed_rows FROM direct_messages
      UNION ALL SELECT 'fact_tickets', count(*), count(*) FILTER (WHERE requester_email IN (SELECT email FROM em)) FROM support_tickets
      UNION ALL SELECT 'fact_user_articles', count(*), count(*) FILTER (WHERE author_id IN (SELECT user_id FROM e)) FROM user_articles
      UNION ALL SELECT 'fact_user_engagement', count(*), count(*) FILTER (WHERE engaging_user_id IN (SELECT user_id FROM e)) FROM user_engagements
      UNION ALL SELECT 'dim_user_profile', count(*) - count(*) FILTER (WHERE user_id IN (SELECT user_id FROM e)), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM e)) FROM user_profiles
      UNION ALL SELECT 'audit_log_gdpr', count(*), 0 FROM erasure_audit)
SELECT "table", row_count, suppressed_rows, row_count > 0 AS loaded FROM r
