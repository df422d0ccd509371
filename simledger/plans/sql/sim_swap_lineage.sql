WITH RECURSIVE dated AS (
    SELECT * FROM installs WHERE profile IS NOT NULL AND sim IS NOT NULL AND start_ts IS NOT NULL
), debuts AS (
    SELECT sim, start_ts,
           (SELECT b.sim FROM dated b WHERE b.profile = a.profile AND b.start_ts < a.start_ts
            ORDER BY b.start_ts DESC, b.sim LIMIT 1) AS predecessor
    FROM dated a QUALIFY row_number() OVER (PARTITION BY sim ORDER BY start_ts, profile) = 1
), chains AS (
    SELECT sim, predecessor, sim AS origin_sim, 0::BIGINT AS swaps, start_ts AS origin_start
    FROM debuts WHERE predecessor IS NULL
    UNION ALL
    SELECT d.sim, d.predecessor, origin_sim, swaps + 1, origin_start
    FROM debuts d JOIN chains c ON c.sim = d.predecessor
)
SELECT * FROM chains
