-- Row counts of the reloaded database.
SELECT "table", row_count, row_count > 0 AS loaded FROM (SELECT 'fact_dms' AS "table", (SELECT count(*) FROM direct_messages) AS row_count
UNION ALL SELECT 'fact_tickets', (SELECT count(*) FROM support_tickets)
UNION ALL SELECT 'fact_user_articles', (SELECT count(*) FROM user_articles)
UNION ALL SELECT 'fact_user_engagement', (SELECT count(*) FROM user_engagements)
UNION ALL SELECT 'dim_user_profile', (SELECT count(*) FROM user_profiles)
UNION ALL SELECT 'audit_log_gdpr', (SELECT count(*) FROM erasure_audit))
