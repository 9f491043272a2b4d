WITH $message_steps
SELECT archive_year, thread_key, messages, first_at, last_at, elapsed_s, weekdays::INT AS weekdays,
    duration_s, duration_s / 3600 AS duration_hours
FROM spans
WHERE scope = 'all'
