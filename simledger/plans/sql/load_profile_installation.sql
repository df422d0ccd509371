SELECT *, TIMESTAMP '2024-07-01' AS upd_dttm FROM installs WHERE profile IS NOT NULL
