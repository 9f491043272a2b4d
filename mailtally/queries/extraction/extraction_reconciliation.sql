WITH $extraction_steps,
fates AS (
    SELECT folder_path,
        CASE
            WHEN NOT EXISTS (FROM roots WHERE starts_with(folder_path || '\', root || '\')) THEN 'outside_archive'
            WHEN folder_path NOT IN (FROM mail_folders) THEN 'unlisted_folder'
            WHEN folder_path IN (SELECT root FROM subfolders) THEN 'skipped_root'
            WHEN outcome != 'kept' THEN outcome
            WHEN regexp_matches(folder_path, '[Ss]pam') THEN 'spam'
            ELSE 'reported'
        END AS fate
    FROM examined
)
SELECT *, count(*) AS items FROM fates GROUP BY ALL
