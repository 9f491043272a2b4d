-- The reported messages of message_log, and their threads in each scope that a statistic uses.
missing AS ($missing_tokens),
years AS (SELECT DISTINCT archive_year FROM message_log),
tidied AS (
    SELECT * REPLACE (
        CASE WHEN ticket_id NOT IN (FROM missing) THEN ticket_id END AS ticket_id,
        CASE WHEN recipients NOT IN (FROM missing) THEN recipients END AS recipients,
        CASE WHEN conversation_id NOT IN (FROM missing) THEN conversation_id END AS conversation_id
    )
    FROM message_log
    WHERE NOT contains(full_path, 'Spam') AND NOT contains(full_path, 'spam')
),
messages AS (
    SELECT *,
        coalesce(ticket_id, conversation_id) AS thread_key,
        string_split(full_path, '\')[-1] AS area,
        coalesce(NOT is_final_reply AND sender LIKE '%@%' AND lower(sender) NOT LIKE '%@example.org', false)
            AS is_question
    FROM tidied
),
threaded AS (FROM messages WHERE thread_key IS NOT NULL),
scoped AS (
    SELECT 'all' AS scope, NULL AS part, * FROM threaded
    UNION ALL SELECT 'all by area', area, * FROM threaded
    UNION ALL SELECT 'overall', NULL, * FROM threaded WHERE NOT regexp_matches(full_path, 'Additional|Media')
    UNION ALL SELECT 'media', NULL, * FROM threaded WHERE is_media
    UNION ALL SELECT 'area', area, * FROM threaded WHERE NOT is_direct_reply
),
extents AS (
    SELECT scope, archive_year, part AS area, thread_key,
        count(*) AS messages,
        count(*) FILTER (is_final_reply) AS final_replies,
        min(sent_at) AS first_at,
        max(sent_at) AS last_at
    FROM scoped
    GROUP BY ALL
),
measured AS (
    SELECT *,
        date_diff('second', first_at, last_at) AS elapsed_s,
        len([d FOR d IN range(first_at::DATE, last_at::DATE, INTERVAL 1 DAY) IF isodow(d) <= 5]) AS weekdays
    FROM extents
),
spans AS (SELECT *, elapsed_s - greatest(elapsed_s // 86400 - weekdays, 0) * 86400 AS duration_s FROM measured),
first_questions AS (
    SELECT archive_year, thread_key, min(sent_at) AS asked_at FROM threaded WHERE is_question GROUP BY ALL
),
first_answers AS (
    SELECT q.*, min(r.sent_at) FILTER (r.is_final_reply AND r.sent_at >= q.asked_at) AS answered_at
    FROM first_questions q JOIN threaded r USING (archive_year, thread_key)
    GROUP BY ALL
)
