WITH $message_steps,
steps AS (
    SELECT archive_year, thread_key, area AS to_area,
        lag(area) OVER thread AS from_area,
        date_diff('second', lag(sent_at) OVER thread, sent_at) AS gap_s
    FROM threaded
    WINDOW thread AS (PARTITION BY archive_year, thread_key ORDER BY sent_at, area)
)
SELECT archive_year, from_area, to_area,
    count(*) AS handoffs, count(DISTINCT thread_key) AS threads, avg(gap_s) AS mean_gap_s
FROM steps
WHERE from_area != to_area
GROUP BY ALL
