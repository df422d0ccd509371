WITH cover AS (
    SELECT *, coalesce(x_dttm, 'infinity') AS until FROM plan_versions WHERE NOT is_update
), moments AS (
    SELECT DISTINCT asset_id, unnest([eff_dttm, until]) AS moment FROM cover
), states AS (
    SELECT m.asset_id, moment,
           first(bundle_id ORDER BY eff_dttm DESC, upd_dttm DESC NULLS LAST, bundle_id) AS bundle_id
    FROM moments m
    LEFT JOIN cover c ON c.asset_id = m.asset_id AND eff_dttm <= moment AND moment < until
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY bundle_id IS DISTINCT FROM lag(bundle_id) OVER (PARTITION BY asset_id ORDER BY moment)
)
SELECT asset_id, bundle_id, moment AS eff_dttm,
       nullif(lead(moment) OVER (PARTITION BY asset_id ORDER BY moment), 'infinity') AS x_dttm
FROM changes QUALIFY bundle_id IS NOT NULL
