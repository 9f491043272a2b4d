WITH $extraction_steps,
-- The spam row is in no figure; it gives the year its rows if there are no messages.
message_log AS (
    SELECT *, 2024 AS archive_year FROM archive_2024
    UNION ALL BY NAME SELECT 2024 AS archive_year, 'Spam' AS full_path
),
$report_steps
FROM report_cells
