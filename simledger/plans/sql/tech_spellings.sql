SELECT tech, lower(tech) AS counted_as, count(*) AS event_count, sum(mb) AS total_mb
FROM usage GROUP BY ALL
