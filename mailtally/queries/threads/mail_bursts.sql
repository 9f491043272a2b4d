WITH $message_steps,
pauses AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY archive_year, thread_key ORDER BY sent_at) AS pause
    FROM threaded
),
runs AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 120 SECOND) OVER (PARTITION BY archive_year, thread_key ORDER BY sent_at)
            AS run
    FROM pauses
)
SELECT archive_year, thread_key,
    min(sent_at) AS started_at,
    max(sent_at) AS ended_at,
    count(*) AS messages,
    count(*) FILTER (is_final_reply) AS final_replies,
    count(DISTINCT sender) AS senders
FROM runs
GROUP BY archive_year, thread_key, run
HAVING count(*) >= 10
