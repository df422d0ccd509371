WITH lines AS (
    SELECT 1 AS stage, curr_cd, cost FROM pairings
    UNION ALL
    SELECT 2, curr_cd, cost FROM pairings WHERE is_kept
    UNION ALL
    SELECT 3, curr_cd, cost FROM pairings
    WHERE is_kept AND start_ts <= evt_dttm AND evt_dttm < coalesce(end_ts, 'infinity')
    UNION ALL
    SELECT 4, curr_cd, mb * rt_amt FROM planned JOIN rates USING (bundle_id) WHERE is_kept
    UNION ALL
    SELECT 5, curr_cd, mb * rt_amt FROM planned JOIN rates USING (bundle_id)
    WHERE is_kept AND evt_dttm::DATE BETWEEN beg_dttm AND coalesce(end_dttm, 'infinity')
    UNION ALL
    SELECT 6, curr_cd, cost FROM charges WHERE is_kept
)
SELECT stage, curr_cd, count(*) AS charge_count, sum(cost) AS total_cost FROM lines GROUP BY ALL
