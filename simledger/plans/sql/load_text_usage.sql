SELECT sid, pid, make_timestamp(evt_ns // 1000 - (evt_ns % 1000 < 0)::INT) AS evt_dttm,
       mb_value AS mb, cc1, cc2, tech, apn_nm, src_nm,
       make_timestamp(ld_ns // 1000 - (ld_ns % 1000 < 0)::INT) AS ld_dttm, bad_field
FROM text_usage
