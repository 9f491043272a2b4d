WITH $report_steps
FROM headline_counts
