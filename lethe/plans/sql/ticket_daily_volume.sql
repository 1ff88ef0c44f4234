-- Tickets per day, distinct requesters, and tickets from unknown emails.
SELECT CAST(creation_timestamp AS DATE) AS day, count(*) AS tickets,
       count(DISTINCT requester_email) AS requesters,
       count(*) FILTER (WHERE requester_email IS NULL
                        OR requester_email NOT IN (SELECT email FROM user_profiles WHERE email IS NOT NULL)) AS unknown
FROM (SELECT DISTINCT * FROM support_tickets WHERE creation_timestamp IS NOT NULL)
GROUP BY 1
