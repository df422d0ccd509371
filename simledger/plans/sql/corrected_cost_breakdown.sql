SELECT curr_cd, tech, count(*) AS event_count, sum(mb) AS total_mb, sum(cost) AS total_cost
FROM charges WHERE is_kept GROUP BY ALL
