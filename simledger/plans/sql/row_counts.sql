SELECT (SELECT count(*) FROM rates) AS rate_card_rows,
       (SELECT count(*) FROM plans) AS sim_plan_rows,
       (SELECT count(*) FROM installs) AS profile_rows,
       (SELECT count(*) FROM usage) AS usage_event_rows
