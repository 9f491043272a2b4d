WITH $extraction_steps
FROM subjects
