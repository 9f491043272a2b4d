WITH $message_steps,
days AS (SELECT area, sent_at::DATE AS day, count(*) AS questions FROM messages WHERE is_question GROUP BY ALL),
compared AS (
    SELECT d.*, coalesce(sum(p.questions), 0)::BIGINT AS prior_questions
    FROM days d LEFT JOIN days p ON p.area = d.area AND p.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL
)
SELECT *, questions / (nullif(prior_questions, 0) / 28) AS ratio
FROM compared
WHERE questions >= 5 AND 7 * questions > prior_questions
