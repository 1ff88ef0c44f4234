-- Direct-message traffic per unordered pair of users.
SELECT least(sender_id, recipient_id) AS user_a, greatest(sender_id, recipient_id) AS user_b,
       count(*) AS messages, count(*) FILTER (WHERE sender_id = least(sender_id, recipient_id)) AS from_a,
       min(message_timestamp) AS first_at, max(message_timestamp) AS last_at
FROM (SELECT DISTINCT * FROM direct_messages
      WHERE sender_id IS NOT NULL AND recipient_id IS NOT NULL AND sender_id <> recipient_id)
GROUP BY 1, 2
