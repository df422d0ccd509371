WITH versions AS (
    SELECT * FROM plan_versions WHERE NOT is_update
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, eff_dttm ORDER BY upd_dttm DESC NULLS LAST, bundle_id) = 1
), arrivals AS (
    SELECT * FROM versions
    QUALIFY bundle_id IS DISTINCT FROM lag(bundle_id) OVER (PARTITION BY asset_id ORDER BY eff_dttm)
), moved AS (
    SELECT asset_id, lag(bundle_id) OVER history AS from_bundle, bundle_id AS to_bundle,
           epoch_us(eff_dttm) - epoch_us(lag(eff_dttm) OVER history) AS stay
    FROM arrivals WINDOW history AS (PARTITION BY asset_id ORDER BY eff_dttm)
)
SELECT from_bundle, to_bundle, count(*) AS moves, count(DISTINCT asset_id) AS sims,
       avg(stay) / 86_400_000_000 AS mean_stay_days
FROM moved WHERE from_bundle IS NOT NULL GROUP BY ALL
