SELECT sum(cost) AS total_cost FROM pairings
