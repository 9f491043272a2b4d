WITH $message_steps,
questions AS (
    SELECT *, lower(sender) AS requester, string_split(requester, '@')[-1] AS domain FROM messages WHERE is_question
),
weighed AS (SELECT *, count(*) OVER (PARTITION BY archive_year, domain, area) AS area_questions FROM questions)
SELECT archive_year, domain,
    count(*) AS questions,
    count(*) FILTER (is_media) AS media_questions,
    count(DISTINCT requester) AS requesters,
    first(area ORDER BY area_questions DESC, area) AS top_area
FROM weighed
GROUP BY ALL
