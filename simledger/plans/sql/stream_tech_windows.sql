SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, lower(tech) AS tech,
       count(*) AS event_count, sum(mb) AS total_mb
FROM (SELECT tech, mb, time_bucket(INTERVAL 15 MINUTE, evt_dttm)
                       - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM usage WHERE evt_dttm IS NOT NULL)
GROUP BY ALL
