WITH $report_steps
FROM final_by_area
