WITH used AS (
    SELECT *, date_trunc('month', evt_dttm)::DATE AS month,
           count(*) OVER (PARTITION BY sid, date_trunc('month', evt_dttm)) AS month_events
    FROM numbered WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL AND mb > 0
), priced AS (
    SELECT sid, month, month_events, mb, bundle_id, rt_amt, curr_cd
    FROM used u JOIN rates r
      ON u.evt_dttm::DATE BETWEEN r.beg_dttm AND coalesce(r.end_dttm, 'infinity')
     AND (r.cc1 IS NULL OR r.cc1 = u.cc1) AND (r.cc2 IS NULL OR r.cc2 = u.cc2)
     AND (r.tech_cd IS NULL OR lower(r.tech_cd) = lower(u.tech))
    WHERE bundle_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_no, bundle_id ORDER BY prio_nbr, rt_amt, curr_cd) = 1
), quotes AS (
    SELECT sid, month, curr_cd, bundle_id, sum(mb * rt_amt) AS cost,
           min(sum(mb * rt_amt)) OVER (PARTITION BY sid, month, curr_cd) AS best
    FROM priced WHERE curr_cd IS NOT NULL
    GROUP BY sid, month, curr_cd, bundle_id HAVING count(rt_amt) = max(month_events)
)
SELECT sid, month, curr_cd, count(*) AS bundles,
       min(bundle_id) FILTER (cost <= best + 1e-9 * abs(best)) AS bundle_id, min(cost) AS best_cost
FROM quotes GROUP BY ALL
