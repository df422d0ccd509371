SELECT event_date, previous_mb, total_mb, event_count,
       CASE WHEN early_count IS NULL THEN 'inserted'
            WHEN early_count < event_count THEN 'updated' ELSE 'unchanged' END AS action
FROM days LEFT JOIN (
    SELECT evt_dttm::DATE AS event_date, count(*) AS early_count,
           coalesce(sum(mb) FILTER (NOT isnan(mb)), 0) AS previous_mb
    FROM usage WHERE ld_dttm < '2024-04-01' GROUP BY ALL) USING (event_date)
