SELECT sid, raw_events, total_mb AS raw_mb,
       row_number() OVER (ORDER BY total_mb DESC NULLS LAST, sid) AS raw_rank,
       unique_events, unique_mb,
       row_number() OVER (ORDER BY unique_mb DESC NULLS LAST, sid) AS unique_rank
FROM sim_totals JOIN (
    SELECT sid AS sim, sum(copies)::BIGINT AS raw_events, count(*) AS unique_events,
           sum(mb) AS unique_mb
    FROM records GROUP BY ALL) ON sim IS NOT DISTINCT FROM sid
