WITH $extraction_steps
FROM senders
