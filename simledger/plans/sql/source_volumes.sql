SELECT src_nm, total_mb,
       if(total_mb < 0, '-', '') || format('{:,}', round_even(abs(total_mb), 0)::BIGINT) AS mb_label
FROM (SELECT src_nm, coalesce(sum(mb) FILTER (NOT isnan(mb)), 0) AS total_mb
      FROM usage GROUP BY ALL)
