WITH $extraction_steps
SELECT message_id, outcome FROM examined
