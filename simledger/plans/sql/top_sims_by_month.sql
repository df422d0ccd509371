SELECT month, tech,
       row_number() OVER (PARTITION BY month, tech ORDER BY total_mb DESC, sid)::INT AS usage_rank,
       sid, total_mb, total_mb / sum(total_mb) OVER (PARTITION BY month, tech) AS share
FROM (SELECT date_trunc('month', evt_dttm)::DATE AS month, lower(tech) AS tech, sid,
             sum(mb) AS total_mb
      FROM usage WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL AND mb > 0 GROUP BY ALL)
QUALIFY usage_rank <= 10
