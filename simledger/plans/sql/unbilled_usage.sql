SELECT date_trunc('month', evt_dttm)::DATE AS month,
       CASE WHEN evt_dttm IS NULL THEN 'null_time'
            WHEN pid IS NULL THEN 'null_pid'
            WHEN event_no NOT IN (SELECT event_no FROM installed WHERE sim IS NOT NULL)
                THEN 'no_installation'
            WHEN event_no NOT IN (SELECT event_no FROM planned) THEN 'no_plan'
            WHEN event_no NOT IN (SELECT event_no FROM charges) THEN 'no_rate'
            WHEN event_no IN (SELECT event_no FROM charges WHERE cost IS NULL) THEN 'no_amount'
            ELSE 'billed' END AS status,
       count(*) AS event_count, sum(mb) AS total_mb
FROM numbered WHERE is_kept GROUP BY 1, 2
