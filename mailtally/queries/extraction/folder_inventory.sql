SELECT f.folder_path,
    (SELECT count(*) FROM mail_folders s WHERE starts_with(s.folder_path, f.folder_path || '\')) AS subfolders,
    count(*) FILTER (i.folder_path = f.folder_path) AS own_items,
    count(message_id) AS subtree_items,
    count(*) FILTER (item_class = 43) AS subtree_mail,
    max(filed_at) AS last_filed_at
FROM mail_folders f LEFT JOIN raw_messages i ON starts_with(i.folder_path || '\', f.folder_path || '\')
GROUP BY f.folder_path
