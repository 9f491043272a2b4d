WITH $message_steps,
marked AS (
    SELECT *, EXISTS (FROM messages o WHERE o.thread_key = m.thread_key AND o.archive_year != m.archive_year) AS shared
    FROM messages m
)
SELECT archive_year, year(sent_at)::INT AS sent_year,
    count(*) AS messages,
    count(*) FILTER (is_final_reply) AS final_replies,
    count(DISTINCT thread_key) AS threads,
    count(DISTINCT thread_key) FILTER (shared) AS shared_threads
FROM marked
GROUP BY ALL
