WITH parents AS (
    SELECT 'pid' AS parent_of, profile AS id FROM installs UNION SELECT 'sid', asset_id FROM plans
), ids AS (
    SELECT column_name, value, regexp_extract(value, '^ *0*([0-9]+)(\.0+)? *$', 1) AS number
    FROM usage_events_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (pid, sid))
)
SELECT column_name,
       CASE WHEN value IS NULL THEN 'null'
            WHEN EXISTS (FROM parents WHERE parent_of = column_name AND id = value) THEN 'exact'
            WHEN number = '' THEN 'malformed'
            WHEN EXISTS (FROM parents WHERE parent_of = column_name AND id = number)
                THEN 'repairable'
            ELSE 'unknown' END AS status,
       count(*) AS row_count, count(DISTINCT value) AS distinct_values
FROM ids GROUP BY 1, 2
