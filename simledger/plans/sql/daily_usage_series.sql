SELECT event_date, total_mb, event_date::VARCHAR AS date_label,
       if(total_mb < 0, '-', '') || format('{:,}', round_even(abs(total_mb), 0)::BIGINT) AS mb_label
FROM days
