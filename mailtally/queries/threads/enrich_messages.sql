WITH $message_steps
SELECT archive_year, sent_at, month, ticket_id, conversation_id, recipients, thread_key, area,
    is_final_reply, is_direct_reply, is_media, is_crm
FROM messages
