SELECT *, TIMESTAMP '2024-07-01' AS crtd_dttm FROM plans
