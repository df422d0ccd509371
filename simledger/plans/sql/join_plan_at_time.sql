SELECT sid, pid, evt_dttm, mb, sim, bundle_id
FROM usage, installs, plans
WHERE profile = pid AND asset_id = sim AND eff_dttm <= evt_dttm AND evt_dttm <= x_dttm
  AND bundle_id IS NOT NULL
