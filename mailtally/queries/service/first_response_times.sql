WITH $message_steps,
waits AS (
    SELECT *,
        date_diff('second', asked_at, answered_at) AS elapsed_s,
        len([d FOR d IN range(asked_at::DATE, answered_at::DATE, INTERVAL 1 DAY) IF isodow(d) <= 5]) AS weekdays
    FROM first_answers
)
SELECT archive_year, thread_key, asked_at, answered_at,
    elapsed_s - greatest(elapsed_s // 86400 - weekdays, 0) * 86400 AS wait_s
FROM waits
