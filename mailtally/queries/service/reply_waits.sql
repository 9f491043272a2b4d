WITH $message_steps,
waits AS (
    SELECT q.archive_year, q.area, q.month, date_diff('second', q.sent_at, r.sent_at) AS wait_s
    FROM (FROM threaded WHERE is_question) q
    ASOF LEFT JOIN (FROM threaded WHERE is_final_reply) r
        ON q.archive_year = r.archive_year AND q.thread_key = r.thread_key AND q.sent_at <= r.sent_at
)
SELECT archive_year, area, month,
    count(*) AS questions,
    count(wait_s) AS answered,
    count(*) FILTER (wait_s <= 86400) AS within_day,
    avg(wait_s) AS mean_wait_s
FROM waits
GROUP BY ALL
