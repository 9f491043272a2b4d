WITH $message_steps
SELECT archive_year, area,
    (row_number() OVER (PARTITION BY archive_year, area ORDER BY duration_s DESC, thread_key))::INT AS place,
    thread_key, duration_s
FROM spans
WHERE scope = 'all by area' AND duration_s > 0
QUALIFY place <= 10
