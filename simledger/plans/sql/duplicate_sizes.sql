SELECT copies AS duplicate_count, count(*) AS records FROM records WHERE copies > 1 GROUP BY ALL
