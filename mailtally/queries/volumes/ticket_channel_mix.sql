WITH $message_steps,
threads AS (
    SELECT archive_year,
        month(min(sent_at))::INT AS month,
        ['none', 'request', 'crm'][max(CASE WHEN ticket_id IS NULL THEN 1 WHEN is_crm THEN 3 ELSE 2 END)] AS channel,
        bool_or(is_final_reply) AS has_reply
    FROM threaded
    GROUP BY archive_year, thread_key
)
SELECT archive_year, month, channel,
    count(*) AS threads,
    count(*) FILTER (has_reply) AS answered,
    count(*) / sum(count(*)) OVER (PARTITION BY archive_year, month) AS share
FROM threads
GROUP BY archive_year, month, channel
