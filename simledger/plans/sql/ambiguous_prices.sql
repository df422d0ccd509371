SELECT sid, pid, evt_dttm, mb, prio_nbr, count(DISTINCT (rt_amt, curr_cd)) AS prices,
       count(DISTINCT bundle_id) AS bundles, min(rt_amt) AS min_rt_amt, max(rt_amt) AS max_rt_amt
FROM (SELECT * FROM candidates WHERE NOT is_revised
      QUALIFY rank() OVER (PARTITION BY event_no ORDER BY prio_nbr) = 1)
GROUP BY event_no, sid, pid, evt_dttm, mb, prio_nbr HAVING prices > 1
