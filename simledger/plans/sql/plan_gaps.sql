WITH cover AS (
    SELECT * FROM plan_versions WHERE NOT is_update AND eff_dttm < coalesce(x_dttm, 'infinity')
)
SELECT a.asset_id, a.x_dttm AS gap_start, min(b.eff_dttm) AS gap_end,
       epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros
FROM cover a JOIN cover b ON b.asset_id = a.asset_id AND coalesce(b.x_dttm, 'infinity') > a.x_dttm
GROUP BY a.asset_id, a.x_dttm HAVING gap_end > gap_start
