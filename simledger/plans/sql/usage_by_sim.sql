SELECT * FROM sim_totals
