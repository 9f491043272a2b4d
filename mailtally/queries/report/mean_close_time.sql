WITH $report_steps
FROM mean_close_time
