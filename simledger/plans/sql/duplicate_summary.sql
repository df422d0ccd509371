SELECT sum(copies - 1)::BIGINT AS total_duplicate_rows, count(*) AS distinct_duplicate_groups
FROM records WHERE copies > 1
