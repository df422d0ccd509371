SELECT table_name, key_value, count(*) AS row_count
FROM (SELECT 'rate_card' AS table_name, bundle_id::VARCHAR AS key_value FROM rates
      UNION ALL SELECT 'sim_card_plan_history', asset_id FROM plans
      UNION ALL SELECT 'profile_installation', profile FROM installs)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
