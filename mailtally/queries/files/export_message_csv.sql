SELECT archive_year,
    strftime(sent_at, '%Y/%m/%d %H:%M:%S') AS sent_at,
    coalesce(ticket_id, 'NA') AS ticket_id,
    coalesce(subject, '') AS subject,
    coalesce(sender, '') AS sender,
    coalesce(recipients, '') AS recipients,
    coalesce(body, '') AS body,
    coalesce(cc, '') AS cc,
    full_path,
    coalesce(conversation_id, '') AS conversation_id,
    if(is_final_reply, 'True', 'False') AS is_final_reply,
    if(is_direct_reply, 'True', 'False') AS is_direct_reply,
    if(is_media, 'True', 'False') AS is_media,
    if(is_crm, 'True', 'False') AS is_crm,
    printf('%02d', month) AS month
FROM message_log
