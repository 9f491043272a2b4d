WITH $message_steps,
kept AS (FROM spans WHERE scope = 'media' AND duration_s > 0 AND duration_s < 15 * 86400)
SELECT archive_year,
    avg(duration_s) AS mean_s,
    stddev_samp(duration_s) AS std_s,
    min(duration_s) AS min_s,
    quantile_cont(duration_s, 0.25) AS p25_s,
    quantile_cont(duration_s, 0.5) AS p50_s,
    quantile_cont(duration_s, 0.75) AS p75_s,
    max(duration_s) AS max_s
FROM years LEFT JOIN kept USING (archive_year)
GROUP BY ALL
