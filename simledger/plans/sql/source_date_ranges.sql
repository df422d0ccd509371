SELECT src_nm, strftime(min(evt_dttm), '%Y-%m-%d') AS first_label,
       strftime(max(evt_dttm), '%Y-%m-%d') AS last_label
FROM usage GROUP BY src_nm
