SELECT sid, pid, count(*) AS event_count, sum(mb) AS total_mb, min(evt_dttm) AS first_seen,
       max(evt_dttm) AS last_seen
FROM (SELECT event_no, sid, pid, evt_dttm, mb FROM installed
      GROUP BY ALL HAVING bool_and(sim <> sid))
GROUP BY sid, pid
