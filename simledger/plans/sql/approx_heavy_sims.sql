SELECT sid, count(*) AS estimated_events, (SELECT count(sid) FROM usage) AS total_events
FROM usage WHERE sid IS NOT NULL GROUP BY sid
HAVING count(*) * 500 >= (SELECT count(sid) FROM usage)
