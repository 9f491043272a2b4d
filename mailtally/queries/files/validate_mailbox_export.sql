WITH item_faults AS (
    SELECT
        folder_path NOT IN (FROM mail_folders) AS unlisted_folder,
        sent_on IS NULL AS null_sent_on,
        subject IS NULL AS null_subject,
        body IS NULL AS null_body,
        sender_address IS NULL AS null_sender_address,
        to_text IS NULL AS null_to_text,
        len(recipient_addresses) = 0 AS no_recipients,
        list_count(recipient_addresses) < len(recipient_addresses) AS null_recipient,
        coalesce(conversation_id, '') IN ($missing_tokens) AS missing_conversation,
        sent_on > filed_at AS sent_after_filed
    FROM raw_messages
),
entry_faults AS (SELECT smtp = '' AS empty_smtp, kind NOT IN ('user', 'list') AS unknown_kind FROM address_book),
folder_faults AS (
    SELECT len(names) > 3 AND array_to_string(names[:-2], '\') NOT IN (FROM mail_folders) AS orphan_folder
    FROM (SELECT string_split(folder_path, '\') AS names FROM mail_folders)
),
totals AS (
    SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM item_faults
    UNION ALL BY NAME SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM entry_faults
    UNION ALL BY NAME SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM folder_faults
)
SELECT check_name, checked, violations
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE violations)
