WITH uses AS (
    SELECT message_id, sent_on, sender_address AS address, true AS sends FROM raw_messages WHERE item_class = 43
    UNION SELECT message_id, sent_on, unnest(recipient_addresses), false FROM raw_messages WHERE item_class = 43
),
gaps AS (
    SELECT *,
        CASE
            WHEN address IN (SELECT address FROM address_book WHERE smtp = '') THEN 'empty_smtp'
            WHEN address IN (SELECT address FROM address_book) THEN NULL
            WHEN lower(address) IN (SELECT lower(address) FROM address_book) THEN 'case_mismatch'
            ELSE 'no_entry'
        END AS gap
    FROM uses
    WHERE address LIKE '/%'
)
SELECT address, gap,
    count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received, max(sent_on) AS last_seen_at
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
