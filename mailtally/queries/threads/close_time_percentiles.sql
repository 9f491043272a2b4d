WITH $message_steps
SELECT archive_year, area,
    count(*) AS threads,
    quantile_cont(duration_s, 0.5) AS p50_s,
    quantile_cont(duration_s, 0.9) AS p90_s,
    quantile_cont(duration_s, 0.99) AS p99_s
FROM spans
WHERE scope = 'area' AND duration_s > 0
GROUP BY ALL
