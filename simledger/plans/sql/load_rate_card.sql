SELECT *, TIMESTAMP '2024-07-01' AS crtd_dttm, TIMESTAMP '2024-07-01' AS upd_dttm
FROM rates WHERE bundle_id IS NOT NULL
