SELECT sid, count(*) FILTER (lower(tech) = '2g') AS events_2g,
       count(*) FILTER (lower(tech) = '3g') AS events_3g, sum(mb) AS total_mb,
       max(evt_dttm) AS last_seen
FROM usage WHERE sid IS NOT NULL AND lower(tech) IN ('2g', '3g', '4g', '5g')
GROUP BY sid HAVING max(lower(tech)) <= '3g'
