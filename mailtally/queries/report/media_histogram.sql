WITH $report_steps
FROM media_histogram
