SELECT sid, evt_dttm, mb,
       max(rt_amt) FILTER (NOT is_revised) AS old_rt_amt,
       max(curr_cd) FILTER (NOT is_revised) AS old_curr_cd,
       max(cost) FILTER (NOT is_revised) AS old_cost,
       max(rt_amt) FILTER (is_revised) AS new_rt_amt,
       max(curr_cd) FILTER (is_revised) AS new_curr_cd,
       max(cost) FILTER (is_revised) AS new_cost
FROM winners WHERE is_kept GROUP BY sid, evt_dttm, mb
HAVING old_rt_amt IS DISTINCT FROM new_rt_amt OR old_curr_cd IS DISTINCT FROM new_curr_cd
