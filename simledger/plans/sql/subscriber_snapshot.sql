WITH sims AS (
    SELECT * FROM installs
    WHERE profile IS NOT NULL AND sim IS NOT NULL
      AND start_ts <= '2024-03-01' AND coalesce(end_ts > '2024-03-01', true)
    QUALIFY row_number() OVER (PARTITION BY profile ORDER BY start_ts DESC, sim) = 1
), bundles AS (
    SELECT * FROM plans
    WHERE bundle_id IS NOT NULL
      AND eff_dttm <= '2024-03-01' AND coalesce(x_dttm > '2024-03-01', true)
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY eff_dttm DESC, upd_dttm DESC NULLS LAST, bundle_id) = 1
)
SELECT profile, sim, start_ts, bundle_id, eff_dttm FROM sims LEFT JOIN bundles ON asset_id = sim
