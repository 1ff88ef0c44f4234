-- Texts of 20+ characters sent by 3+ distinct senders.
SELECT message_text, count(DISTINCT sender_id) AS senders, count(*) AS messages,
       count(DISTINCT recipient_id) AS recipients
FROM (SELECT DISTINCT * FROM direct_messages WHERE message_text IS NOT NULL AND length(message_text) >= 20)
GROUP BY 1 HAVING count(DISTINCT sender_id) >= 3
