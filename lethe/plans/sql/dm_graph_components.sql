-- Connected components of the undirected direct-message graph: every node with the smallest
-- user id it can reach and the number of nodes it can reach, itself included.
WITH RECURSIVE e AS (
    SELECT sender_id AS a, recipient_id AS b FROM direct_messages
    WHERE sender_id IS NOT NULL AND recipient_id IS NOT NULL
    UNION
    SELECT recipient_id, sender_id FROM direct_messages
    WHERE sender_id IS NOT NULL AND recipient_id IS NOT NULL
),
nodes AS (
    SELECT sender_id AS n FROM direct_messages WHERE sender_id IS NOT NULL
    UNION
    SELECT recipient_id FROM direct_messages WHERE recipient_id IS NOT NULL
),
reach(n, r) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT reach.n, e.b FROM reach JOIN e ON reach.r = e.a
)
SELECT n AS user_id, min(r) AS component_id, count(*) AS component_size FROM reach GROUP BY n
