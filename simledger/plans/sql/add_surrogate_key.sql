SELECT row_number() OVER (
           ORDER BY evt_dttm, sid, pid, mb, cc1, cc2, tech, apn_nm, src_nm, ld_dttm) AS event_id, *
FROM usage
