WITH $message_steps,
counts AS (SELECT archive_year, area, count(*) AS replies FROM messages WHERE is_final_reply GROUP BY ALL),
grid AS (
    SELECT archive_year, area, coalesce(replies, 0) AS replies
    FROM (SELECT DISTINCT area, unnest((SELECT list(DISTINCT archive_year) FROM counts)) AS archive_year FROM counts)
    LEFT JOIN counts USING (archive_year, area)
)
SELECT g.archive_year, g.area, g.replies,
    g.replies / sum(g.replies) OVER (PARTITION BY g.archive_year) AS share,
    (SELECT 1 + count(*) FROM grid o WHERE o.archive_year = g.archive_year AND o.replies > g.replies)::INT AS place,
    p.replies AS previous_replies,
    g.replies / nullif(p.replies, 0) - 1 AS growth
FROM grid g LEFT JOIN grid p ON p.area = g.area AND p.archive_year = g.archive_year - 1
