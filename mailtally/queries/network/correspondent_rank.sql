WITH RECURSIVE deliveries AS (
    SELECT DISTINCT message_id, lower(sender_address) AS source, lower(unnest(recipient_addresses)) AS target
    FROM raw_messages
    WHERE item_class = 43
),
edges AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM deliveries
    WHERE source != target
    GROUP BY source, target
),
nodes AS (
    SELECT address, address NOT IN (SELECT source FROM edges) AS dead_end, count(*) OVER () AS n
    FROM (SELECT source AS address FROM edges UNION SELECT target FROM edges)
),
scores(step, address, dead_end, n, score) AS (
    SELECT 0, *, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, address, dead_end, n,
        0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS received FROM scores JOIN edges ON source = address GROUP BY target
    ) ON target = address
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
