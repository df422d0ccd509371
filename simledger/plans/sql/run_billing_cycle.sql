WITH next_usage AS (
    SELECT sid::VARCHAR AS sid, pid::VARCHAR AS pid,
           make_timestamp(evt_dttm // 1000 - (evt_dttm % 1000 < 0)::INT) AS evt_dttm,
           mb, cc1, cc2, tech, apn_nm, src_nm,
           make_timestamp(ld_dttm // 1000 - (ld_dttm % 1000 < 0)::INT) AS ld_dttm
    FROM usage_events_next
), kept AS (
    FROM (FROM usage UNION ALL FROM next_usage)
    QUALIFY row_number() OVER (PARTITION BY sid, evt_dttm, mb ORDER BY ld_dttm, pid, cc1, cc2, tech) = 1
), recharged AS (
    SELECT sim, evt_dttm, bundle_id, curr_cd, mb * rt_amt AS cost
    FROM kept u JOIN installs ON profile = pid JOIN merged_plans ON asset_id = sim
         JOIN rates r USING (bundle_id)
    WHERE start_ts <= evt_dttm AND evt_dttm < coalesce(end_ts, 'infinity')
      AND eff_dttm <= evt_dttm AND evt_dttm < coalesce(x_dttm, 'infinity')
      AND evt_dttm::DATE BETWEEN beg_dttm AND coalesce(end_dttm, 'infinity')
      AND (r.cc1 IS NULL OR r.cc1 = u.cc1) AND (r.cc2 IS NULL OR r.cc2 = u.cc2)
      AND (tech_cd IS NULL OR lower(tech_cd) = lower(tech))
    QUALIFY row_number() OVER (
        PARTITION BY sid, evt_dttm, mb
        ORDER BY prio_nbr, eff_dttm DESC, start_ts DESC, bundle_id, rt_amt, curr_cd, sim) = 1
)
SELECT sim, date_trunc('month', evt_dttm)::DATE AS month, bundle_id, curr_cd,
       count(*) FILTER (is_kept) AS previous_events, sum(cost) FILTER (is_kept) AS previous_cost,
       count(*) FILTER (is_kept IS NULL) AS event_count, sum(cost) FILTER (is_kept IS NULL) AS total_cost
FROM (FROM charges WHERE is_kept UNION ALL BY NAME FROM recharged) GROUP BY ALL
