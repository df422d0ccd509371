SELECT asset_id, bundle_id, eff_dttm, x_dttm, nullif(reached, 'infinity') AS prior_end,
       if(eff_dttm = reached, 'touch', 'overlap') AS kind
FROM (SELECT *, max(coalesce(x_dttm, 'infinity')) OVER (
                    PARTITION BY asset_id ORDER BY eff_dttm, x_dttm, bundle_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM plans WHERE asset_id IS NOT NULL AND eff_dttm IS NOT NULL)
WHERE eff_dttm <= reached
