WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_profiles
    FROM (SELECT profile, date_trunc('month', min(start_ts))::DATE AS cohort_month
          FROM installs WHERE profile IS NOT NULL GROUP BY profile)
)
SELECT cohort_month, date_diff('month', cohort_month, evt_dttm::DATE)::INT AS months_since,
       cohort_profiles, count(DISTINCT pid) AS active_profiles, sum(mb) AS total_mb
FROM usage JOIN cohorts ON profile = pid AND evt_dttm >= cohort_month GROUP BY ALL
