-- The loaded support_tickets after upserting the daily feed by ticket_id, the latest file winning.
WITH s AS (SELECT ticket_id, requester_email, ticket_subject, CASE WHEN regexp_matches(trim(creation_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(creation_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(creation_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(creation_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS creation_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at DESC, source_file DESC, requester_email DESC NULLS LAST, ticket_subject DESC NULLS LAST, creation_timestamp DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY ticket_id) AS versions FROM daily_support_tickets WHERE ticket_id IS NOT NULL) WHERE rn = 1)),
n AS (SELECT ticket_id, requester_email, ticket_subject, CASE WHEN regexp_matches(trim(creation_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(creation_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(creation_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(creation_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS creation_timestamp FROM daily_support_tickets WHERE ticket_id IS NULL)
SELECT s.* FROM support_tickets t JOIN s ON t.ticket_id = s.ticket_id
UNION ALL SELECT t.* FROM support_tickets t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticket_id = t.ticket_id)
UNION ALL SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM support_tickets t WHERE t.ticket_id = s.ticket_id)
UNION ALL SELECT * FROM n
