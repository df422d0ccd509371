WITH judged AS (
    SELECT asset_id, action <> 'kept' AS incoming, EXISTS (
        FROM merged_plans b
        WHERE b.asset_id = a.asset_id AND b.eff_dttm <> a.eff_dttm
          AND greatest(a.eff_dttm, b.eff_dttm) < least(a.x_dttm, b.x_dttm, 'infinity')) AS clashes
    FROM merged_plans a WHERE asset_id IN (SELECT asset_id FROM plan_versions WHERE is_update)
)
SELECT asset_id, count(*) FILTER (incoming) AS incoming_versions,
       count(*) FILTER (incoming AND clashes) AS overlapping_versions,
       overlapping_versions = 0 AS accepted
FROM judged GROUP BY asset_id
