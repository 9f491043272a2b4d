WITH $csv_steps,
message_log AS (FROM csv_messages),
$report_steps
FROM report_cells
