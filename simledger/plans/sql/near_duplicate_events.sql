WITH marked AS (
    SELECT *, evt_dttm > lag(evt_dttm) OVER (PARTITION BY sid, mb ORDER BY evt_dttm)
                         + INTERVAL 1 SECOND AS opens
    FROM records WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL AND mb IS NOT NULL
), labelled AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sid, mb ORDER BY evt_dttm) AS chain_no
    FROM marked
)
SELECT sid, mb, min(evt_dttm) AS first_dttm, max(evt_dttm) AS last_dttm,
       sum(copies)::BIGINT AS row_count, count(*) AS distinct_times
FROM labelled GROUP BY sid, mb, chain_no HAVING count(*) > 1
