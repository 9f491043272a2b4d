WITH $message_steps
SELECT archive_year, recipients, ticket_id,
    count(*) - 1 AS followups, min(sent_at) AS first_reply_at, max(sent_at) AS last_reply_at
FROM messages
WHERE is_final_reply AND recipients IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
