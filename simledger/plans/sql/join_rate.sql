SELECT asset_id, bundle_id, eff_dttm, x_dttm, rt_amt, curr_cd
FROM plans JOIN rates USING (bundle_id)
