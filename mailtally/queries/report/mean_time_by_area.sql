WITH $report_steps
SELECT archive_year, area, threads, mean_s FROM means WHERE scope = 'area'
