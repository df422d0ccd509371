WITH marked AS (
    SELECT *, evt_dttm > lag(evt_dttm) OVER (PARTITION BY sid ORDER BY evt_dttm)
                         + INTERVAL 30 MINUTE AS opens
    FROM usage WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL
), labelled AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sid ORDER BY evt_dttm) AS session_no
    FROM marked
)
SELECT sid, min(evt_dttm) AS session_start, max(evt_dttm) AS session_end, count(*) AS event_count,
       sum(mb) AS total_mb, count(DISTINCT lower(tech)) AS techs
FROM labelled GROUP BY sid, session_no
