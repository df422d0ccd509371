SELECT * FROM usage WHERE ld_dttm BETWEEN '2024-02-01' AND '2024-03-01'
