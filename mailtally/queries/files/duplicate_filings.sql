SELECT first(message_id ORDER BY filed_at, message_id) AS first_message_id,
    count(*) AS copies,
    list_sort(list(DISTINCT folder_path)) AS folder_paths
FROM raw_messages
WHERE item_class = 43 AND sent_on IS NOT NULL
GROUP BY sent_on, sender_address, subject, body, recipient_addresses
HAVING count(*) > 1
