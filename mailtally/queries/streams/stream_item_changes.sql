WITH at_start AS (SELECT message_id, folder_path, true AS was_there FROM raw_messages),
at_end AS (SELECT message_id, folder_path, true AS is_there FROM ($merged_items) WHERE folder_path IS NOT NULL)
SELECT folder_path,
    count(was_there) AS items_before,
    count(is_there) AS items_after,
    count(*) FILTER (was_there IS NULL) AS arrived,
    count(*) FILTER (is_there IS NULL) AS departed
FROM at_start FULL JOIN at_end USING (message_id, folder_path)
GROUP BY ALL
