-- Daily tickets bound to the fact schema.
SELECT ticket_id, requester_email, ticket_subject, CASE WHEN regexp_matches(trim(creation_timestamp), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?$') THEN TRY_CAST(substr(trim(creation_timestamp), 1, 10) || ' ' || coalesce(nullif(regexp_extract(trim(creation_timestamp), '^.{10}[T ](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || '.' || rpad(regexp_extract(trim(creation_timestamp), '\.(\d{1,6})Z?$', 1), 6, '0') AS TIMESTAMP) END AS creation_timestamp
FROM daily_support_tickets
