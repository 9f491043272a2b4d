WITH $message_steps,
threads AS (SELECT area, first_at::DATE AS opens, last_at::DATE AS closes FROM spans WHERE scope = 'all by area'),
days AS (
    SELECT area, unnest(generate_series(min(opens), max(closes), INTERVAL 1 DAY))::DATE AS day
    FROM threads
    GROUP BY area
)
SELECT area, day,
    count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(*) FILTER (opens <= day AND closes > day) AS backlog
FROM days JOIN threads USING (area)
GROUP BY ALL
