SELECT sid, pid, evt_dttm, mb,
       CASE WHEN pid IS NULL THEN 'null_pid' WHEN count(profile) = 0 THEN 'no_profile'
            WHEN count(sim) = 0 THEN 'null_sim' WHEN count(p.bundle_id) = 0 THEN 'no_plan'
            ELSE 'no_rate' END AS reason
FROM numbered
LEFT JOIN installs ON profile = pid
LEFT JOIN plans p ON asset_id = sim AND eff_dttm <= evt_dttm AND evt_dttm <= x_dttm
LEFT JOIN rates r ON r.bundle_id = p.bundle_id
GROUP BY event_no, sid, pid, evt_dttm, mb HAVING count(r.bundle_id) = 0
