WITH $message_steps,
last_replies AS (SELECT thread_key, max(sent_at) AS replied_at FROM threaded WHERE is_final_reply GROUP BY ALL)
SELECT thread_key,
    last(area ORDER BY sent_at, area) AS area,
    count(*) AS open_questions,
    min(sent_at) AS waiting_since,
    replied_at IS NOT NULL AS reopened
FROM threaded LEFT JOIN last_replies USING (thread_key)
WHERE is_question AND (replied_at IS NULL OR replied_at < sent_at)
GROUP BY thread_key, replied_at
