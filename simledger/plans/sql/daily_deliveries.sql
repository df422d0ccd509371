SELECT ld_dttm::DATE AS load_date, count(*) AS event_count, sum(mb) AS total_mb
FROM usage WHERE ld_dttm IS NOT NULL GROUP BY ALL
