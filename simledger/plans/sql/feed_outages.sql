SELECT src_nm, lag(evt_dttm) OVER (PARTITION BY src_nm ORDER BY evt_dttm) AS silent_from,
       evt_dttm AS silent_until, epoch_us(silent_until) - epoch_us(silent_from) AS silent_micros
FROM usage WHERE src_nm IS NOT NULL AND evt_dttm IS NOT NULL
QUALIFY silent_micros > 3 * 3_600_000_000
