SELECT day AS event_date,
       coalesce(sum(d.total_mb) FILTER (d.event_date = day), 0) AS total_mb,
       coalesce(sum(d.total_mb) FILTER (d.event_date > day - 7), 0) / 7 AS avg_7d_mb,
       coalesce(sum(d.total_mb) FILTER (d.event_date = day - 7), 0) AS week_ago_mb,
       coalesce(sum(d.total_mb) FILTER (d.event_date >= date_trunc('month', day)), 0)
           AS month_to_date_mb
FROM (SELECT range::DATE AS day FROM range(DATE '2024-01-01', DATE '2024-05-01', INTERVAL 1 DAY))
LEFT JOIN days d ON d.event_date <= day
GROUP BY day
