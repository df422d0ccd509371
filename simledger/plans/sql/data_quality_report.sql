WITH checks(check_name, checked_rows, failed_rows) AS (
    SELECT 'duplicate_event', count(*), count(*) - (SELECT count(*) FROM records) FROM usage
    UNION ALL SELECT 'null_pid', count(*), count(*) - count(pid) FROM usage
    UNION ALL SELECT 'unknown_pid', count(*),
        (SELECT count(pid) FROM usage ANTI JOIN installs ON profile = pid) FROM usage
    UNION ALL SELECT 'bad_time', count(*),
        count(*) FILTER (evt_dttm IS NULL OR evt_dttm < 100_000_000_000_000_000) FROM usage_events
    UNION ALL SELECT 'bad_mb', count(*),
        count(*) FILTER (mb IS NULL OR isnan(mb) OR mb < 0) FROM usage
    UNION ALL SELECT 'tech_case', count(*), count(*) FILTER (tech <> lower(tech)) FROM usage
    UNION ALL SELECT 'loaded_early', count(*), count(*) FILTER (ld_dttm < evt_dttm) FROM usage
    UNION ALL SELECT 'plan_window', count(*),
        count(*) FILTER (eff_dttm IS NULL OR eff_dttm > x_dttm) FROM plans
    UNION ALL SELECT 'installation_window', count(*),
        count(*) FILTER (start_ts IS NULL OR start_ts > end_ts) FROM installs
    UNION ALL SELECT 'rate_window', count(*),
        count(*) FILTER (beg_dttm IS NULL OR beg_dttm > end_dttm) FROM rates
)
SELECT *, failed_rows = 0 AS passed FROM checks
