WITH $extraction_steps
FROM archived
