WITH $report_steps
FROM area_workload
