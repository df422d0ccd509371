WITH judged_plans AS (
    SELECT asset_id,
           CASE WHEN asset_id IS NULL OR bundle_id IS NULL THEN 'rejected'
                WHEN bundle_id IN (SELECT bundle_id FROM rates) THEN 'kept' ELSE 'orphan' END AS fate
    FROM plans
), judged_installs AS (
    SELECT profile,
           CASE WHEN profile IS NULL THEN 'rejected'
                WHEN sim IS NULL OR sim IN (SELECT asset_id FROM judged_plans WHERE fate = 'kept')
                    THEN 'kept'
                WHEN sim IN (SELECT asset_id FROM plans) THEN 'cascaded' ELSE 'orphan' END AS fate
    FROM installs
), fates AS (
    SELECT 'rate_card' AS table_name, if(bundle_id IS NULL, 'rejected', 'kept') AS fate FROM rates
    UNION ALL SELECT 'sim_card_plan_history', fate FROM judged_plans
    UNION ALL SELECT 'profile_installation', fate FROM judged_installs
    UNION ALL SELECT 'usage_events',
           CASE WHEN pid IS NULL OR pid IN (SELECT profile FROM judged_installs WHERE fate = 'kept')
                    THEN 'kept'
                WHEN pid IN (SELECT profile FROM installs) THEN 'cascaded' ELSE 'orphan' END
    FROM usage
    UNION ALL SELECT
        unnest(['rate_card', 'sim_card_plan_history', 'profile_installation', 'usage_events']), NULL
)
SELECT table_name, count(fate) AS input_rows,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'cascaded') AS cascaded_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows
FROM fates GROUP BY table_name
