SELECT src_nm, count(*) AS input_rows, count(bad_field) AS bad_rows,
       if(bad_rows = 0, 'loaded', 'failed') AS status,
       if(bad_rows = 0, input_rows, 0) AS stored_rows
FROM text_usage GROUP BY src_nm
