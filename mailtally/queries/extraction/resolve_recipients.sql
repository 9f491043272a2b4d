WITH $extraction_steps
FROM recipient_texts
