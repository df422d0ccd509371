SELECT evt_dttm::DATE AS event_date, ld_dttm::DATE AS load_date, count(*) AS event_count,
       sum(mb) AS total_mb
FROM usage GROUP BY ALL
