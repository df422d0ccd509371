SELECT profile, a.sim AS sim_a, b.sim AS sim_b, greatest(a.start_ts, b.start_ts) AS overlap_start,
       least(a.end_ts, b.end_ts) AS overlap_end
FROM installs a JOIN installs b USING (profile)
WHERE a.sim < b.sim AND a.start_ts IS NOT NULL AND b.start_ts IS NOT NULL
  AND overlap_start < coalesce(overlap_end, 'infinity')
