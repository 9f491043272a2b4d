-- The records of csv_exports, split by the CSV grammar, each with the reason why it is invalid, if any.
no_value AS ($missing_tokens),
csv_texts AS (
    SELECT archive_year, file_name,
        unnest(regexp_extract_all(content, '((?:"[^"]*"?|[^"])*?)(?:\r\n|\z)', 1)[2:]) AS record
    FROM csv_exports
),
csv_fields AS (
    SELECT *, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"?|[^",])*)', 1)
    ] AS f
    FROM csv_texts
    WHERE record != ''
),
csv_records AS (
    SELECT *, try_strptime(f[1], '%Y/%m/%d %H:%M:%S') AS sent_at,
        CASE
            WHEN len(f) != 14 THEN 'field_count'
            WHEN sent_at IS NULL OR strftime(sent_at, '%Y/%m/%d %H:%M:%S') != f[1] THEN 'bad_time'
            WHEN f[8] IS NULL THEN 'no_path'
            WHEN len([flag FOR flag IN f[10:13] IF flag IN ('True', 'False')]) != 4 THEN 'bad_flag'
            WHEN NOT regexp_full_match(coalesce(f[14], ''), '0[1-9]|1[0-2]') THEN 'bad_month'
        END AS reason
    FROM csv_fields
),
csv_messages AS (
    SELECT archive_year, sent_at,
        CASE WHEN f[2] NOT IN (FROM no_value) THEN f[2] END AS ticket_id,
        f[3] AS subject,
        f[4] AS sender,
        CASE WHEN f[5] NOT IN (FROM no_value) THEN f[5] END AS recipients,
        f[6] AS body,
        f[7] AS cc,
        f[8] AS full_path,
        CASE WHEN f[9] NOT IN (FROM no_value) THEN f[9] END AS conversation_id,
        f[10] = 'True' AS is_final_reply,
        f[11] = 'True' AS is_direct_reply,
        f[12] = 'True' AS is_media,
        f[13] = 'True' AS is_crm,
        try_cast(f[14] AS INT) AS month
    FROM csv_records
    WHERE reason IS NULL
)
