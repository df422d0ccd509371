SELECT src_nm, TIMESTAMP '2024-07-01' AS load_time, max(ld_dttm) AS last_delivery,
       epoch_us(load_time) - epoch_us(last_delivery) AS age_micros
FROM usage GROUP BY src_nm
