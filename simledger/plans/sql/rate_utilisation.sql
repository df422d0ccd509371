SELECT bundle_id, prio_nbr, rt_amt, curr_cd, count(*) - count(event_no) AS rate_rows,
       count(event_no) AS event_count, sum(mb) AS total_mb, sum(cost) AS total_cost
FROM (FROM rates WHERE bundle_id IS NOT NULL UNION ALL BY NAME FROM charges WHERE is_kept)
GROUP BY ALL
