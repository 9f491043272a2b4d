WITH $report_steps
FROM area_month_pivot
