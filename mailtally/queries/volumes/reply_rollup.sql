WITH $message_steps,
levels AS (
    SELECT 'month' AS level, * FROM messages
    UNION ALL BY NAME SELECT 'area' AS level, * EXCLUDE (month) FROM messages
    UNION ALL BY NAME SELECT 'year' AS level, * EXCLUDE (area, month) FROM messages
    UNION ALL BY NAME SELECT 'total' AS level, * EXCLUDE (archive_year, area, month) FROM messages
)
SELECT level, archive_year, area, month,
    count(*) AS emails,
    count(DISTINCT thread_key) AS threads,
    count(*) FILTER (is_final_reply) AS final_replies,
    count(*) FILTER (is_final_reply AND is_direct_reply) AS direct_replies
FROM levels
GROUP BY ALL
