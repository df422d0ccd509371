WITH lags AS (
    SELECT src_nm, epoch_us(ld_dttm) - epoch_us(evt_dttm) AS lag FROM usage
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY src_nm, lag >= 0 ORDER BY lag) AS place,
           count(*) OVER (PARTITION BY src_nm, lag >= 0) AS n
    FROM lags
)
SELECT src_nm, count(*) AS event_count, count(*) - count(lag) AS unknown_events,
       count(*) FILTER (lag < 0) AS early_events,
       count(*) FILTER (lag > 86_400_000_000) AS late_events,
       min(lag) FILTER (lag >= 0 AND place * 100 >= n * 50) AS p50_micros,
       min(lag) FILTER (lag >= 0 AND place * 100 >= n * 95) AS p95_micros,
       min(lag) FILTER (lag >= 0 AND place * 100 >= n * 99) AS p99_micros
FROM ranked GROUP BY src_nm
