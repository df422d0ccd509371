WITH dated AS (
    SELECT *, coalesce(x_dttm, 'infinity') AS until,
           unnest(range(DATE '2024-01-01', DATE '2024-05-01', INTERVAL 1 DAY))::DATE AS report_date
    FROM plan_versions WHERE NOT is_update
), presence AS (
    SELECT report_date, bundle_id, asset_id,
           bool_or(eff_dttm <= report_date AND report_date < until) AS today,
           bool_or(eff_dttm <= report_date - 1 AND report_date - 1 < until) AS yesterday
    FROM dated GROUP BY ALL
)
SELECT report_date, bundle_id, count(*) FILTER (today) AS active_sims,
       count(*) FILTER (today AND NOT yesterday) AS joined_sims,
       count(*) FILTER (yesterday AND NOT today) AS left_sims
FROM presence GROUP BY ALL
