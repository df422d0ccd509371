SELECT sid, event_date, day_mb,
       sum(day_mb) OVER (dates RANGE INTERVAL 6 DAY PRECEDING) AS mb_7d,
       sum(day_mb) OVER (dates RANGE INTERVAL 29 DAY PRECEDING) AS mb_30d,
       (event_date - lag(event_date) OVER dates - 1)::INT AS idle_days
FROM (SELECT sid, evt_dttm::DATE AS event_date, coalesce(sum(mb), 0) AS day_mb
      FROM usage WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL GROUP BY ALL)
WINDOW dates AS (PARTITION BY sid ORDER BY event_date)
