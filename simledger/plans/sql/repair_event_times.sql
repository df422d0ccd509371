SELECT sid::VARCHAR AS sid, mb, evt_dttm AS raw_epoch,
       CASE WHEN evt_dttm < 100_000_000_000 THEN 's'
            WHEN evt_dttm < 100_000_000_000_000 THEN 'ms' ELSE 'us' END AS unit,
       make_timestamp(evt_dttm * CASE unit WHEN 's' THEN 1_000_000 WHEN 'ms' THEN 1000 ELSE 1 END)
           AS repaired_dttm,
       coalesce(make_timestamp(ld_dttm // 1000 - (ld_dttm % 1000 < 0)::INT)
                BETWEEN repaired_dttm AND repaired_dttm + INTERVAL 60 DAY, false) AS confirmed
FROM usage_events WHERE evt_dttm > 0 AND evt_dttm < 100_000_000_000_000_000
