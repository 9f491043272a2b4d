WITH requests AS (
    SELECT message_id, replace(string_split(folder_path, '\')[-1], '%2F', '|') AS area,
        unnest(recipient_addresses) AS address
    FROM raw_messages
    WHERE item_class = 43 AND contains(subject, 'Input needed: ') AND NOT regexp_matches(folder_path, '[Ss]pam')
),
counts AS (
    SELECT area, smtp AS helper, count(DISTINCT message_id) AS requests
    FROM requests JOIN address_book USING (address)
    WHERE kind = 'user' AND smtp != '' AND NOT contains(smtp, 'desk@example')
    GROUP BY ALL
)
SELECT area, (row_number() OVER (PARTITION BY area ORDER BY requests DESC, helper))::INT AS place, helper, requests
FROM counts
QUALIFY place <= 5
