WITH $message_steps
SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour,
    count(sent_at) AS emails,
    count(*) FILTER (is_question) AS questions,
    count(*) FILTER (is_final_reply) AS final_replies
FROM range(168) AS week(slot) LEFT JOIN messages ON slot = (isodow(sent_at) - 1) * 24 + hour(sent_at)
GROUP BY slot
