SELECT grouping(month, tech, cc1)::INT AS level, month, tech, cc1, count(*) AS event_count,
       sum(mb) AS total_mb, count(DISTINCT sid) AS sims
FROM (SELECT date_trunc('month', evt_dttm)::DATE AS month, lower(tech) AS tech, cc1, sid, mb
      FROM usage)
GROUP BY CUBE (month, tech, cc1) HAVING count(*) > 0
