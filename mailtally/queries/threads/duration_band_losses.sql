WITH $message_steps
SELECT archive_year, scope,
    count(*) FILTER (duration_s = 0) AS instant,
    count(*) FILTER (duration_s > 0 AND duration_s < cap * 86400) AS kept,
    count(*) FILTER (duration_s >= cap * 86400) AS over_cap
FROM spans JOIN (VALUES ('overall', 30), ('media', 15), ('area', 40)) AS caps(scope, cap) USING (scope)
GROUP BY ALL
