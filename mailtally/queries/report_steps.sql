-- The report's tables and cells, from message_log.
$message_steps,
repeats AS (
    SELECT archive_year, count(*) - 1 AS followups
    FROM messages
    WHERE is_final_reply AND recipients IS NOT NULL
    GROUP BY archive_year, recipients, ticket_id
),
counts AS (
    SELECT archive_year,
        count(sent_at) AS emails,
        count(DISTINCT coalesce(ticket_id, 'NA')) FILTER (sent_at IS NOT NULL) AS distinct_queries,
        count(DISTINCT coalesce(ticket_id, 'NA')) FILTER (is_final_reply AND is_crm) AS crm_queries,
        count(DISTINCT thread_key) FILTER (is_media) AS media_queries,
        count(*) FILTER (is_final_reply) + media_queries AS final_replies,
        count(*) FILTER (is_final_reply AND is_direct_reply) AS direct_replies
    FROM years LEFT JOIN messages USING (archive_year)
    GROUP BY archive_year
),
shares AS (
    SELECT *,
        10000 * direct_replies // nullif(final_replies, 0) AS hundredths,
        2 * (10000 * direct_replies - hundredths * final_replies) + hundredths % 2 > final_replies AS goes_up
    FROM counts
),
headline_counts AS (
    SELECT archive_year, emails, distinct_queries, crm_queries,
        (SELECT coalesce(sum(followups), 0) FROM repeats r WHERE r.archive_year = s.archive_year)::BIGINT
            AS followups,
        final_replies, direct_replies, (hundredths + goes_up::INT) / 100 AS direct_pct, media_queries
    FROM shares s
),
means AS (
    SELECT scope, archive_year, area, count(*) AS threads, (sum(duration_s) // count(*))::BIGINT AS mean_s,
        printf('%d days %02d', mean_s // 86400, mean_s % 86400 // 3600)[:9] || ' hours' AS label
    FROM spans
    WHERE duration_s > 0 AND duration_s < 86400 * CASE scope WHEN 'overall' THEN 30 WHEN 'area' THEN 40 END
    GROUP BY scope, archive_year, area
),
mean_close_time AS (
    SELECT archive_year, coalesce(threads, 0) AS threads, mean_s, label
    FROM years LEFT JOIN (FROM means WHERE scope = 'overall') USING (archive_year)
),
general_statistics AS (
    SELECT archive_year,
        unnest(range(1, 10))::INT AS position,
        unnest([
            'emails', 'distinct_queries', 'crm_queries', 'followups', 'final_replies', 'direct_replies',
            'direct_pct', 'media_queries', 'mean_close_time'
        ]) AS metric,
        unnest([
            emails::TEXT, distinct_queries::TEXT, crm_queries::TEXT, followups::TEXT, final_replies::TEXT,
            direct_replies::TEXT, regexp_replace(printf('%.2f %%', direct_pct), '0 %', ' %'),
            media_queries::TEXT, label
        ]) AS value
    FROM headline_counts JOIN mean_close_time USING (archive_year)
),
media_durations AS (
    SELECT archive_year, thread_key, duration_s,
        (duration_s // 86400) || ' days ' || strftime(make_timestamp(duration_s * 1000000), '%H:%M:%S')
            AS duration_text
    FROM spans
    WHERE scope = 'media'
),
media_histogram AS (
    SELECT b.archive_year, hours, count(thread_key) AS queries
    FROM (SELECT archive_year, unnest(range(0, 58, 2))::INT AS hours FROM years) b
    LEFT JOIN media_durations d
        ON d.archive_year = b.archive_year AND duration_s > 0 AND duration_s >= hours * 3600
        AND (duration_s < (hours + 2) * 3600 OR (hours = 56 AND duration_s = 58 * 3600))
    GROUP BY ALL
),
final_by_area AS (
    SELECT archive_year, area,
        count(*) AS replies,
        count(*) FILTER (NOT is_media AND NOT is_direct_reply) AS assisted,
        count(*) FILTER (is_direct_reply) AS direct,
        count(*) FILTER (is_media) AS media
    FROM messages
    WHERE is_final_reply
    GROUP BY ALL
),
area_workload AS (
    SELECT archive_year, area, assisted AS replies, mean_s, label
    FROM final_by_area JOIN means USING (archive_year, area)
    WHERE scope = 'area' AND assisted > 0
),
direct_by_area AS (SELECT archive_year, area, direct AS replies FROM final_by_area WHERE direct > 0),
direct_by_month AS (
    SELECT archive_year, month, count(*) AS replies
    FROM messages
    WHERE is_final_reply AND is_direct_reply
    GROUP BY ALL
),
area_month_counts AS (
    SELECT archive_year, area, month, count(*) AS replies, count(*) FILTER (is_direct_reply) AS direct_replies
    FROM messages
    WHERE is_final_reply
    GROUP BY ALL
),
area_month_pivot AS (
    PIVOT (SELECT archive_year, area, printf('m%02d', month) AS name, replies FROM area_month_counts)
    ON name IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
    USING max(replies)
),
report_rows AS (
    SELECT 'general_statistics' AS table_name, 'metric' AS key_name, to_json(t) AS fields FROM general_statistics t
    UNION ALL SELECT 'media_histogram', 'hours', to_json(t) FROM media_histogram t
    UNION ALL SELECT 'media_durations', 'thread_key', to_json(t) FROM media_durations t
    UNION ALL SELECT 'area_workload', 'area', to_json(t) FROM area_workload t
    UNION ALL SELECT 'direct_by_area', 'area', to_json(t) FROM direct_by_area t
    UNION ALL SELECT 'area_month_pivot', 'area', to_json(t) FROM area_month_pivot t
    UNION ALL SELECT 'direct_by_month', 'month', to_json(t) FROM direct_by_month t
),
report_cells AS (
    SELECT (fields ->> 'archive_year')::INT AS archive_year, table_name, fields ->> key_name AS row_key,
        column_name, fields ->> column_name AS cell
    FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM report_rows)
    WHERE column_name NOT IN ('archive_year', key_name) AND cell IS NOT NULL
)
