SELECT pid, if(pid IN (SELECT profile FROM installs), 'released', 'waiting') AS status,
       count(*) AS event_count, sum(mb) AS total_mb
FROM usage GROUP BY pid
