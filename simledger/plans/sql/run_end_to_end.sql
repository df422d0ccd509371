SELECT (SELECT sid FROM sim_totals ORDER BY total_mb DESC NULLS LAST, sid LIMIT 1) AS top_sid,
       (SELECT max(total_mb) FROM sim_totals) AS top_mb,
       (SELECT count(*) FILTER (lower(tech) = '3g') FROM usage) AS total_3g_events,
       (SELECT sum(copies - 1)::BIGINT FROM records WHERE copies > 1) AS total_duplicate_rows,
       (SELECT count(*) FROM records WHERE copies > 1) AS distinct_duplicate_groups,
       (SELECT sum(cost) FROM pairings) AS total_cost,
       (SELECT count(*) FROM days) AS usage_days
