SELECT * EXCLUDE (is_update), TIMESTAMP '2024-07-01' AS crtd_dttm
FROM plan_rows WHERE asset_id IS NOT NULL AND bundle_id IS NOT NULL
