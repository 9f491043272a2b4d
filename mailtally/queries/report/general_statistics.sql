WITH $report_steps
FROM general_statistics
