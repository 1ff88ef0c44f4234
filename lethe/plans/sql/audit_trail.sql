-- Every audit row as stored.
SELECT id, target_user_id, action, "table", rows_affected, "timestamp", step FROM erasure_audit
