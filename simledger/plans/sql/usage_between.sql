SELECT * FROM usage WHERE evt_dttm BETWEEN '2024-02-01' AND '2024-03-01'
