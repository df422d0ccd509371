SELECT sid, pid, evt_dttm, mb, sim FROM usage JOIN installs ON profile = pid
