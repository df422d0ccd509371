SELECT sid, evt_dttm, mb FROM usage_events
