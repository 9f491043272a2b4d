WITH merged AS ($merged_items)
FROM (
    WITH raw_messages AS (
        FROM merged WHERE folder_path IS NOT NULL AND item_class IS NOT NULL AND recipient_addresses IS NOT NULL
    ),
    $extraction_steps
    FROM archive_2024
)
