SELECT sid, pid, evt_dttm, mb, bundle_id, beg_dttm AS rate_from, end_dttm AS rate_to, rt_amt,
       curr_cd, cost
FROM pairings WHERE evt_dttm::DATE BETWEEN beg_dttm AND coalesce(end_dttm, 'infinity')
