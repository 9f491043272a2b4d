WITH $message_steps
SELECT archive_year, thread_key, messages, final_replies, first_at, last_at, duration_s FROM spans WHERE scope = 'all'
