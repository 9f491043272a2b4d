WITH $csv_steps
SELECT archive_year, file_name, reason, count(*) AS records FROM csv_records WHERE reason IS NOT NULL GROUP BY ALL
