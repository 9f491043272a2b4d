SELECT date_trunc('hour', sent_on) AS hour_start,
    count(*) AS items,
    count(DISTINCT row(sent_on, sender_address, subject)) AS distinct_mails,
    count(*) FILTER (filed_at > sent_on + INTERVAL 24 HOUR) AS late_items
FROM raw_messages
WHERE item_class = 43 AND sent_on IS NOT NULL
GROUP BY ALL
