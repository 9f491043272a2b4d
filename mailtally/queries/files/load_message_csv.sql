WITH $csv_steps
FROM csv_messages
