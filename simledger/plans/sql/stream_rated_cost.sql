SELECT evt_dttm::DATE AS event_date, bundle_id, curr_cd, count(*) AS event_count,
       sum(mb) AS total_mb, sum(cost) AS total_cost
FROM charges GROUP BY ALL
