WITH $extraction_steps,
below AS (
    SELECT *, string_split(replace(folder_path[length(root) + 2:], '%2F', '/'), '\') AS names
    FROM subfolders
    WHERE NOT list_has_any(names, ['Drafts', 'Hold/Review'])
),
chosen AS (
    SELECT folder_path, archive_year, len(names)::INT AS depth FROM below
    UNION ALL SELECT root, archive_year, 0 FROM roots ANTI JOIN below USING (root)
)
SELECT chosen.*, count(message_id) AS items
FROM chosen LEFT JOIN raw_messages USING (folder_path)
GROUP BY ALL
