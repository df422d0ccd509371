SELECT sid, event_date, day_mb, median(day_mb) OVER recent AS median_mb,
       count(*) OVER recent AS history_days
FROM (SELECT sid, evt_dttm::DATE AS event_date, sum(mb) AS day_mb
      FROM records WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL AND mb > 0 GROUP BY ALL)
WINDOW recent AS (PARTITION BY sid ORDER BY event_date
                  RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_days >= 7 AND day_mb > 10 * median_mb
