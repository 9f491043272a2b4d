WITH $extraction_steps
FROM archive_2024
