WITH epochs AS (
    SELECT 'usage_events' AS table_name, column_name, epoch
    FROM usage_events UNPIVOT INCLUDE NULLS (epoch FOR column_name IN (evt_dttm, ld_dttm))
    UNION ALL
    SELECT 'profile_installation', column_name, epoch FROM profile_installation
    UNPIVOT INCLUDE NULLS (epoch FOR column_name IN (beg_dttm, end_dttm, crt_dttm))
    UNION ALL
    SELECT 'sim_card_plan_history', column_name, epoch FROM sim_card_plan_history
    UNPIVOT INCLUDE NULLS (epoch FOR column_name IN (eff_dttm, x_dttm, upd_dttm))
    UNION ALL
    SELECT 'rate_card', column_name, epoch
    FROM rate_card UNPIVOT INCLUDE NULLS (epoch FOR column_name IN (beg_dttm, end_dttm))
)
SELECT table_name, column_name,
       CASE WHEN epoch IS NULL THEN 'null'
            WHEN abs(epoch::HUGEINT) < 100_000_000_000 THEN 's'
            WHEN abs(epoch::HUGEINT) < 100_000_000_000_000 THEN 'ms'
            WHEN abs(epoch::HUGEINT) < 100_000_000_000_000_000 THEN 'us' ELSE 'ns' END AS unit,
       count(*) AS row_count
FROM epochs GROUP BY ALL
