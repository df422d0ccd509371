SELECT (SELECT count(bundle_id) FROM rates) AS rate_card_rows,
       (SELECT count(asset_id) FROM plans WHERE bundle_id IS NOT NULL) AS sim_plan_rows,
       (SELECT count(profile) FROM installs) AS profile_rows,
       (SELECT count(*) FROM usage) AS usage_event_rows
