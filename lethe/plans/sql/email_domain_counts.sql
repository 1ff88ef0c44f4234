-- Profiles and tickets per email domain.
WITH p AS (SELECT CASE WHEN contains(email, '@') THEN lower(trim(string_split(email, '@')[-1])) END AS domain,
                  count(DISTINCT user_id) AS users FROM user_profiles GROUP BY 1),
     t AS (SELECT CASE WHEN contains(requester_email, '@') THEN lower(trim(string_split(requester_email, '@')[-1])) END AS domain,
                  count(*) AS tickets FROM support_tickets GROUP BY 1)
SELECT coalesce(p.domain, t.domain) AS domain, coalesce(p.users, 0) AS users, coalesce(t.tickets, 0) AS tickets
FROM p FULL JOIN t ON p.domain IS NOT DISTINCT FROM t.domain
