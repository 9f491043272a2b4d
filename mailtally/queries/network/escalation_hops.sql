WITH RECURSIVE edges AS (
    SELECT DISTINCT lower(sender_address) AS source, lower(unnest(recipient_addresses)) AS target
    FROM raw_messages
    WHERE item_class = 43
),
starts AS (
    SELECT 'desk@example.org' AS address
    UNION SELECT lower(address) FROM address_book WHERE smtp = 'desk@example.org'
),
-- Each step carries along everything found so far, and the search ends after a step that finds nothing.
search(step, address, hops, via) AS (
    SELECT 0, address, 0, NULL::TEXT FROM starts
    UNION ALL
    (
        SELECT step + 1, address, min(hops), first(via ORDER BY hops, via)
        FROM (FROM search UNION ALL SELECT step, target, hops + 1, source FROM search JOIN edges ON source = address)
        WHERE address IS NOT NULL AND step = (SELECT max(hops) FROM search)
        GROUP BY step, address
    )
)
SELECT address, hops, via FROM search WHERE step = hops
