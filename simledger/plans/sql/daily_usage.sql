SELECT event_date, total_mb FROM days
