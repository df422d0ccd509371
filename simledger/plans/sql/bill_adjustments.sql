WITH priced AS (
    SELECT * FROM winners WHERE is_kept
    QUALIFY count(*) OVER (PARTITION BY event_no, sim, rt_amt, curr_cd) = 1
), accounts AS (
    SELECT sim, date_trunc('month', evt_dttm)::DATE AS month, curr_cd,
           count(DISTINCT event_no) AS event_count,
           coalesce(sum(cost) FILTER (NOT is_revised), 0) AS old_cost,
           coalesce(sum(cost) FILTER (is_revised), 0) AS new_cost
    FROM priced GROUP BY ALL
)
SELECT sim, month, curr_cd, if(new_cost - old_cost > 0, 'debit', 'credit') AS note_type,
       event_count, old_cost, new_cost, new_cost - old_cost AS amount
FROM accounts WHERE abs(new_cost - old_cost) > 1e-9
