SELECT evt_dttm::DATE AS event_date, count(*) AS row_count, count(DISTINCT pid) AS profiles,
       min(pid) AS min_pid, max(pid) AS max_pid, sum(mb) AS total_mb
FROM usage GROUP BY ALL
