SELECT sid, pid, evt_dttm, mb, tech, sim, bundle_id, rt_amt, curr_cd, cost FROM pairings
