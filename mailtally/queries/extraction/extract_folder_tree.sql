WITH $extraction_steps,
runs AS (
    FROM (VALUES
        ('\\desk@example.org\Inbox', ['Drafts', 'Hold/Review', '* Archive 2023']),
        ('\\desk@example.org\Inbox\Pending', ['Drafts'])
    ) AS t(root, excluded)
    WHERE root IN (FROM mail_folders)
),
below AS (
    SELECT root, folder_path
    FROM runs JOIN mail_folders ON starts_with(folder_path, root || '\')
    WHERE NOT list_has_any(string_split(replace(folder_path[length(root) + 2:], '%2F', '/'), '\'), excluded)
),
chosen AS (SELECT folder_path FROM below UNION ALL SELECT root FROM runs ANTI JOIN below USING (root))
SELECT * EXCLUDE (message_id, folder_path) REPLACE (
    nullif(subject, '') AS subject, nullif(sender, '') AS sender, nullif(body, '') AS body, nullif(cc, '') AS cc
)
FROM kept JOIN chosen USING (folder_path)
