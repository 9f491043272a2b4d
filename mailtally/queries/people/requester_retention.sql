WITH $message_steps,
questions AS (
    SELECT lower(sender) AS requester, sent_at,
        date_trunc('month', min(sent_at) OVER (PARTITION BY lower(sender)))::DATE AS cohort_month
    FROM messages
    WHERE is_question
),
cohorts AS (SELECT cohort_month, count(DISTINCT requester) AS size FROM questions GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sent_at)::INT AS months_later,
    count(DISTINCT requester) AS requesters,
    count(DISTINCT requester) / max(size) AS share
FROM questions JOIN cohorts USING (cohort_month)
GROUP BY ALL
