SELECT * FROM sim_totals ORDER BY total_mb DESC NULLS LAST, sid
