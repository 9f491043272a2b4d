-- The items that remain once item_changes is applied to raw_messages.
SELECT * EXCLUDE (filed_at), NULL::BIGINT AS last_change_id
FROM raw_messages ANTI JOIN item_changes USING (message_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_kind, changed_at), change_id AS last_change_id
FROM (
    FROM item_changes
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY changed_at DESC, change_id DESC) = 1
)
WHERE change_kind != 'delete'
