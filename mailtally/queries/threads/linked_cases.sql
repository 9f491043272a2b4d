WITH RECURSIVE $message_steps,
named AS (SELECT 'T:' || ticket_id AS ticket, 'C:' || conversation_id AS conversation, sent_at FROM threaded),
links AS (SELECT ticket AS a, conversation AS b FROM named UNION SELECT conversation, ticket FROM named),
reached(node, origin) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = node WHERE b > origin
),
cases AS (SELECT node, min(origin) AS case_key FROM reached GROUP BY node)
SELECT case_key,
    count(DISTINCT ticket) AS tickets,
    count(DISTINCT conversation) AS conversations,
    count(*) AS messages,
    min(sent_at) AS first_at,
    max(sent_at) AS last_at
FROM named JOIN cases ON node = coalesce(ticket, conversation)
GROUP BY case_key
