WITH $message_steps,
untagged AS (
    SELECT archive_year, conversation_id, sent_at, count(*) AS messages
    FROM messages
    WHERE ticket_id IS NULL AND conversation_id IS NOT NULL
    GROUP BY ALL
)
SELECT u.*, c.ticket_id AS adopted_ticket_id, date_diff('second', u.sent_at, c.sent_at) AS offset_s
FROM untagged u LEFT JOIN (FROM messages WHERE ticket_id IS NOT NULL) c USING (archive_year, conversation_id)
QUALIFY row_number() OVER (
    PARTITION BY u.archive_year, u.conversation_id, u.sent_at ORDER BY abs(offset_s), c.sent_at DESC, c.ticket_id
) = 1
