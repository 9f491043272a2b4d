WITH $report_steps
FROM report_cells
