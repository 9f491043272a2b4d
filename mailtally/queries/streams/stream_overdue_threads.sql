WITH $message_steps
SELECT archive_year, thread_key, asked_at, asked_at + INTERVAL 48 HOUR AS due_at, answered_at
FROM first_answers
WHERE due_at < (SELECT max(sent_at) FROM messages) AND (answered_at IS NULL OR answered_at > due_at)
