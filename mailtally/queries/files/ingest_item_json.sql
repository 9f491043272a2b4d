WITH lines AS MATERIALIZED (SELECT try_cast(line_text AS JSON) AS j FROM item_json)
SELECT DISTINCT
    try_cast(j ->> 'message_id' AS BIGINT) AS message_id,
    j ->> 'folder_path' AS folder_path,
    try_cast(j ->> 'item_class' AS INT) AS item_class,
    try_cast(j ->> 'sent_on' AS TIMESTAMP) AS sent_on,
    j ->> 'subject' AS subject,
    j ->> 'body' AS body,
    j ->> 'sender_address' AS sender_address,
    try_cast(j -> 'recipient_addresses' AS TEXT[]) AS recipient_addresses,
    j ->> 'to_text' AS to_text,
    j ->> 'cc_text' AS cc_text,
    j ->> 'conversation_id' AS conversation_id
FROM lines
WHERE json_type(j, 'message_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, 'item_class') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, 'folder_path') = 'VARCHAR'
    AND json_structure(json_extract(j, 'recipient_addresses'))::TEXT IN ('["VARCHAR"]', '["NULL"]')
    AND (
        (j ->> 'sent_on') IS NULL
        OR sent_on IS NOT NULL
            AND regexp_full_match(j ->> 'sent_on', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
    )
