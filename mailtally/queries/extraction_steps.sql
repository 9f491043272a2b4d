-- Every step of extraction for all of raw_messages, whatever the folder.
no_value AS ($missing_tokens),
users AS (SELECT address, smtp FROM address_book WHERE kind = 'user'),
sender_rules AS (
    SELECT message_id, sender_address, smtp, regexp_extract(sender_address, '[^/=]*\z') AS token,
        CASE
            WHEN sender_address IS NULL THEN 'none'
            WHEN kind = 'list' THEN 'list'
            WHEN kind IS DISTINCT FROM 'user' THEN 'raw'
            WHEN smtp != '' THEN 'user'
            WHEN token ILIKE 'ESCM%' THEN 'legacy'
            ELSE 'internal'
        END AS resolved_by
    FROM raw_messages LEFT JOIN address_book ON address = sender_address
),
senders AS (
    SELECT message_id,
        CASE resolved_by
            WHEN 'none' THEN 'unknown'
            WHEN 'raw' THEN sender_address
            WHEN 'legacy' THEN token
            WHEN 'internal' THEN 'none@example.org'
            ELSE smtp
        END AS sender,
        resolved_by
    FROM sender_rules
),
recipient_lists AS (
    SELECT message_id,
        string_agg(coalesce(smtp, to_text), '; ' ORDER BY place) AS joined,
        count(*) - count(smtp) AS misses
    FROM (
        SELECT message_id, to_text,
            unnest(recipient_addresses) AS address, generate_subscripts(recipient_addresses, 1) AS place
        FROM raw_messages
    )
    LEFT JOIN users USING (address)
    GROUP BY message_id
),
recipient_texts AS (
    SELECT message_id,
        CASE
            WHEN misses > 0 AND to_text IS NULL THEN NULL
            ELSE replace(replace(coalesce(joined, ''), sender, ''), ' ;', '')
        END AS recipients,
        coalesce(misses, 0)::INT AS unresolved
    FROM raw_messages JOIN senders USING (message_id) LEFT JOIN recipient_lists USING (message_id)
),
cleaned_subjects AS (
    SELECT message_id,
        list_reduce(
            [subject, ',', '''', '"', '[EXT] ', 'RE:', 'FW:', 'Input needed: ', 'Re: ', 'R:', '[EXT]: '],
            lambda rest, noise: replace(rest, noise, '')
        ) AS cleaned
    FROM raw_messages
    WHERE subject IS NOT NULL
),
subject_pieces AS (
    SELECT message_id,
        string_split(cleaned, '(#') AS crm,
        string_split(cleaned, 'REQ-') AS request,
        len(crm) > 1 AS has_crm,
        if(has_crm, string_split(string_split(crm[2], '- ')[2], ')')[1], 'REQ-' || request[2][:8]) AS ticket,
        has_crm AND ticket IS NULL AS malformed
    FROM cleaned_subjects
),
subjects AS (
    SELECT message_id,
        CASE WHEN NOT malformed THEN if(has_crm, crm[1], request[1]) END AS subject,
        CASE WHEN ticket NOT IN (FROM no_value) THEN ticket END AS ticket_id,
        CASE WHEN NOT malformed THEN has_crm END AS is_crm,
        malformed
    FROM subject_pieces
),
examined AS (
    SELECT message_id,
        date_trunc('second', sent_on) AS sent_at,
        ticket_id,
        s.subject,
        sender,
        CASE WHEN recipients NOT IN (FROM no_value) THEN recipients END AS recipients,
        replace(body, '"', '') AS body,
        cc_text AS cc,
        replace(folder_path, '%2F', '|') AS full_path,
        CASE WHEN conversation_id NOT IN (FROM no_value) THEN conversation_id END AS conversation_id,
        contains(sender, 'desk@example') AND contains(coalesce(to_text, ''), '@') AS is_final_reply,
        contains(folder_path, 'Direct Replies') AS is_direct_reply,
        contains(folder_path, 'Media') AS is_media,
        is_crm,
        month(sent_on)::INT AS month,
        folder_path,
        CASE
            WHEN item_class != 43 THEN 'not_mail'
            WHEN regexp_matches(r.subject, 'Undeliverable:|Message Recall') THEN 'bounce'
            WHEN r.subject IS NULL THEN 'no_subject'
            WHEN r.body IS NULL THEN 'no_body'
            WHEN sent_on IS NULL THEN 'no_sent_on'
            WHEN to_text IS NULL AND (contains(sender, 'desk@example') OR unresolved > 0) THEN 'no_to_text'
            WHEN malformed THEN 'bad_ticket'
            ELSE 'kept'
        END AS outcome
    FROM raw_messages r
    JOIN senders USING (message_id)
    JOIN recipient_texts USING (message_id)
    LEFT JOIN subjects s USING (message_id)
),
kept AS (SELECT * EXCLUDE (outcome) FROM examined WHERE outcome = 'kept'),
roots AS (
    SELECT folder_path AS root, try_cast(right(folder_path, 4) AS INT) AS archive_year
    FROM mail_folders
    WHERE regexp_full_match(folder_path, regexp_escape('\\desk@example.org\Inbox\* Archive ') || '[0-9]{4}')
),
subfolders AS (FROM roots JOIN mail_folders ON starts_with(folder_path, root || '\')),
archived AS (
    SELECT message_id, archive_year, kept.* EXCLUDE (message_id, folder_path)
    FROM kept
    JOIN (
        SELECT archive_year, folder_path FROM subfolders
        UNION ALL SELECT archive_year, root FROM roots ANTI JOIN subfolders USING (root)
    ) USING (folder_path)
),
tree_2024 AS (FROM mail_folders WHERE starts_with(folder_path || '\', '\\desk@example.org\Inbox\* Archive 2024\')),
archive_2024 AS (
    SELECT * EXCLUDE (folder_path)
    FROM kept SEMI JOIN tree_2024 USING (folder_path)
    WHERE folder_path != '\\desk@example.org\Inbox\* Archive 2024' OR (SELECT count(*) FROM tree_2024) = 1
)
