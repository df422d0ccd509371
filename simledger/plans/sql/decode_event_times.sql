SELECT evt_dttm AS raw_epoch,
       make_timestamp(evt_dttm // 1000 - (evt_dttm % 1000 < 0)::INT) AS evt_dttm
FROM usage_events
