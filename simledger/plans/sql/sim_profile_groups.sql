WITH RECURSIVE links AS (
    SELECT DISTINCT profile, sim FROM installs WHERE sim IS NOT NULL
), reach(sim, other) AS (
    SELECT sim, sim FROM links
    UNION
    SELECT reach.sim, b.sim FROM reach JOIN links a ON a.sim = other JOIN links b USING (profile)
), members AS (
    SELECT sim, min(other) AS group_id FROM reach GROUP BY sim
), sizes AS (
    SELECT group_id, count(DISTINCT sim) AS group_sims, count(DISTINCT profile) AS group_profiles
    FROM members JOIN links USING (sim) GROUP BY group_id
), volumes AS (
    SELECT group_id, coalesce(sum(mb), 0) AS group_mb
    FROM members LEFT JOIN usage ON sid = sim GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id) JOIN volumes USING (group_id)
