$merged_items
