WITH $message_steps
SELECT ticket_id,
    min(sent_at) AS first_at,
    max(sent_at) AS last_at,
    count(*) AS messages,
    count(*) FILTER (is_final_reply) AS final_replies,
    count(DISTINCT archive_year)::INT AS archive_years,
    bool_or(is_crm) AS is_crm,
    last(area ORDER BY sent_at, area) AS last_area
FROM messages
WHERE ticket_id IS NOT NULL
GROUP BY ticket_id
