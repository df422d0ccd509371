SELECT sim, date_trunc('month', evt_dttm)::DATE AS month, bundle_id, curr_cd,
       count(*) AS event_count, count(*) - count(cost) AS unpriced_events, sum(mb) AS total_mb,
       sum(cost) AS total_cost
FROM charges WHERE is_kept GROUP BY ALL
