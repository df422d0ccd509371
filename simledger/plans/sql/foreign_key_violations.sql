SELECT 'fk_ue_profile' AS constraint_name, count(*) - count(pid) AS null_rows,
       count(pid) AS orphan_rows
FROM usage ANTI JOIN installs ON profile = pid
UNION ALL
SELECT 'fk_profile_sim', count(*) - count(sim), count(sim)
FROM installs ANTI JOIN plans ON asset_id = sim
UNION ALL
SELECT 'fk_sim_rate_card', count(*) - count(bundle_id), count(bundle_id)
FROM plans ANTI JOIN rates USING (bundle_id)
