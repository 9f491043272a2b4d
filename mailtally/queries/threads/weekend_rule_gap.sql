WITH $message_steps,
compared AS (
    SELECT *, coalesce(list_sum([
        date_diff('second', greatest(d, first_at), least(d + INTERVAL 1 DAY, last_at))
        FOR d IN generate_series(first_at::DATE, last_at::DATE, INTERVAL 1 DAY) IF isodow(d) <= 5
    ]), 0) AS weekday_s
    FROM spans
    WHERE scope = 'all'
)
SELECT archive_year, isodow(first_at)::INT AS start_weekday,
    count(*) AS threads,
    count(*) FILTER (duration_s > weekday_s) AS overstated,
    count(*) FILTER (duration_s < weekday_s) AS understated,
    sum(duration_s)::BIGINT AS duration_sum_s,
    sum(weekday_s)::BIGINT AS weekday_sum_s
FROM compared
GROUP BY ALL
