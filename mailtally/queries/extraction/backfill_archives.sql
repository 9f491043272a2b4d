WITH $extraction_steps
SELECT archive_year, month,
    count(*) AS messages,
    count(*) FILTER (is_final_reply) AS final_replies,
    count(DISTINCT ticket_id) AS tickets,
    min(sent_at) AS first_at,
    max(sent_at) AS last_at
FROM archived
GROUP BY ALL
