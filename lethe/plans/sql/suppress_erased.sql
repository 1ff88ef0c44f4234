-- Incoming rows the erasure rules change or drop for every user already in the audit log.
WITH e AS (SELECT DISTINCT target_user_id AS user_id FROM erasure_audit
           WHERE target_user_id IS NOT NULL AND NOT regexp_matches(target_user_id, '^\s*$') AND target_user_id <> 'DELETED'),
em AS (SELECT DISTINCT email FROM user_profiles WHERE email IS NOT NULL AND user_id IN (SELECT user_id FROM e))
SELECT 'historical' AS source, 1 AS step, 'fact_user_engagement' AS "table", 'UPDATE' AS action, (SELECT count(*) FROM user_engagements WHERE engaging_user_id IN (SELECT user_id FROM e)) AS rows_affected
UNION ALL SELECT 'historical', 2, 'fact_user_articles', 'UPDATE', (SELECT count(*) FROM user_articles WHERE author_id IN (SELECT user_id FROM e))
UNION ALL SELECT 'historical', 3, 'fact_tickets', 'UPDATE', (SELECT count(*) FROM support_tickets WHERE requester_email IN (SELECT email FROM em))
UNION ALL SELECT 'historical', 4, 'fact_dms', 'UPDATE', (SELECT count(*) FROM direct_messages WHERE sender_id IN (SELECT user_id FROM e))
UNION ALL SELECT 'historical', 5, 'fact_dms', 'UPDATE', (SELECT count(*) FROM direct_messages WHERE recipient_id IN (SELECT user_id FROM e))
UNION ALL SELECT 'historical', 6, 'dim_user_profile', 'DELETE', (SELECT count(*) FROM user_profiles WHERE user_id IN (SELECT user_id FROM e))
UNION ALL SELECT 'daily' AS source, 1 AS step, 'fact_user_engagement' AS "table", 'UPDATE' AS action, (SELECT count(*) FROM daily_user_engagements WHERE engaging_user_id IN (SELECT user_id FROM e)) AS rows_affected
UNION ALL SELECT 'daily', 2, 'fact_user_articles', 'UPDATE', (SELECT count(*) FROM daily_user_articles WHERE author_id IN (SELECT user_id FROM e))
UNION ALL SELECT 'daily', 3, 'fact_tickets', 'UPDATE', (SELECT count(*) FROM daily_support_tickets WHERE requester_email IN (SELECT email FROM em))
UNION ALL SELECT 'daily', 4, 'fact_dms', 'UPDATE', (SELECT count(*) FROM daily_direct_messages WHERE sender_id IN (SELECT user_id FROM e))
UNION ALL SELECT 'daily', 5, 'fact_dms', 'UPDATE', (SELECT count(*) FROM daily_direct_messages WHERE recipient_id IN (SELECT user_id FROM e))
UNION ALL SELECT 'daily', 6, 'dim_user_profile', 'DELETE', (SELECT count(*) FROM daily_user_profiles WHERE user_id IN (SELECT user_id FROM e))
