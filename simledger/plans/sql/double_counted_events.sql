SELECT sid, pid, evt_dttm, mb, count(*) AS match_count, sum(cost) AS total_cost
FROM pairings GROUP BY event_no, sid, pid, evt_dttm, mb HAVING count(*) > 1
