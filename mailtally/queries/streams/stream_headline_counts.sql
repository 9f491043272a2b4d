WITH $report_steps
SELECT archive_year, emails, distinct_queries, crm_queries, followups FROM headline_counts WHERE emails > 0
