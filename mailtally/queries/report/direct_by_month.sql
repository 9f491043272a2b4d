WITH $report_steps
FROM direct_by_month
