WITH $extraction_steps
SELECT message_id, sent_at, month, full_path, string_split(full_path, '\')[-1] AS area,
    is_final_reply, is_direct_reply, is_media
FROM examined
WHERE outcome != 'not_mail'
