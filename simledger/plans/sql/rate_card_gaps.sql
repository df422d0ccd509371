WITH general AS (
    SELECT bundle_id, beg_dttm, coalesce(end_dttm, 'infinity') AS end_dttm FROM rates
    WHERE coalesce(cc1, cc2, tech_cd) IS NULL AND beg_dttm <= coalesce(end_dttm, 'infinity')
), starts AS (
    SELECT bundle_id, DATE '-infinity' AS opens FROM plans WHERE bundle_id IS NOT NULL
    UNION SELECT bundle_id, end_dttm + 1 FROM general
), gaps AS (
    SELECT s.bundle_id, opens, coalesce(min(beg_dttm), 'infinity') AS closes
    FROM starts s LEFT JOIN general g ON g.bundle_id = s.bundle_id AND end_dttm >= opens
    GROUP BY ALL
)
SELECT bundle_id, nullif(opens, '-infinity') AS first_date,
       nullif(closes, 'infinity') - 1 AS last_date, count(DISTINCT asset_id) AS sims
FROM gaps JOIN plan_versions USING (bundle_id)
WHERE NOT is_update AND greatest(eff_dttm, opens) < least(x_dttm, closes)
GROUP BY ALL
