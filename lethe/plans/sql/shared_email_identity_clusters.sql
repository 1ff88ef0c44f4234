-- Users linked by a shared profile email, directly or in chains: every user in a cluster of
-- two or more with the smallest user id of the cluster and its size.
WITH RECURSIVE e AS (
    SELECT DISTINCT p1.user_id AS a, p2.user_id AS b
    FROM user_profiles p1 JOIN user_profiles p2 ON p1.email = p2.email
    WHERE p1.user_id IS NOT NULL AND p2.user_id IS NOT NULL AND p1.user_id <> p2.user_id
),
reach(n, r) AS (
    SELECT DISTINCT a, a FROM e
    UNION
    SELECT reach.n, e.b FROM reach JOIN e ON reach.r = e.a
)
SELECT n AS user_id, min(r) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY n
