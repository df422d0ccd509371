SELECT 'rate_card' AS table_name, 'bundle_id' AS column_name,
       count(*) - count(bundle_id) AS null_rows, count(*) AS total_rows FROM rates
UNION ALL
SELECT 'sim_card_plan_history', 'asset_id', count(*) - count(asset_id), count(*) FROM plans
UNION ALL
SELECT 'sim_card_plan_history', 'bundle_id', count(*) - count(bundle_id), count(*) FROM plans
UNION ALL
SELECT 'profile_installation', 'profile', count(*) - count(profile), count(*) FROM installs
