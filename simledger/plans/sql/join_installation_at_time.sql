SELECT sid, pid, evt_dttm, mb, sim, start_ts, end_ts FROM installed
