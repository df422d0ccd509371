-- Steps that the statements in this folder build on. DuckDB evaluates only those that are used.
WITH usage AS (
    SELECT sid::VARCHAR AS sid, pid::VARCHAR AS pid,
           make_timestamp(evt_dttm // 1000 - (evt_dttm % 1000 < 0)::INT) AS evt_dttm,
           mb, cc1, cc2, tech, apn_nm, src_nm,
           make_timestamp(ld_dttm // 1000 - (ld_dttm % 1000 < 0)::INT) AS ld_dttm
    FROM usage_events
), installs AS (
    SELECT pid::VARCHAR AS profile, asset_id::VARCHAR AS sim,
           make_timestamp(beg_dttm // 1000 - (beg_dttm % 1000 < 0)::INT) AS start_ts,
           make_timestamp(end_dttm // 1000 - (end_dttm % 1000 < 0)::INT) AS end_ts,
           src_cd AS src,
           make_timestamp(crt_dttm // 1000 - (crt_dttm % 1000 < 0)::INT) AS crtd_dttm
    FROM profile_installation
), plan_rows AS (
    SELECT asset_id::VARCHAR AS asset_id, bundle_id,
           make_timestamp(eff_dttm // 1000 - (eff_dttm % 1000 < 0)::INT) AS eff_dttm,
           make_timestamp(x_dttm // 1000 - (x_dttm % 1000 < 0)::INT) AS x_dttm,
           why_cd,
           make_timestamp(upd_dttm // 1000 - (upd_dttm % 1000 < 0)::INT) AS upd_dttm,
           is_update
    FROM (SELECT *, false AS is_update FROM sim_card_plan_history
          UNION ALL SELECT *, true FROM sim_card_plan_updates)
), plans AS (
    SELECT * EXCLUDE (is_update) FROM plan_rows WHERE NOT is_update
), rate_rows AS (
    SELECT bundle_id, cc1, cc2, tech_cd,
           make_timestamp(beg_dttm // 1000 - (beg_dttm % 1000 < 0)::INT)::DATE AS beg_dttm,
           make_timestamp(end_dttm // 1000 - (end_dttm % 1000 < 0)::INT)::DATE AS end_dttm,
           rt_amt, curr_cd, prio_nbr, is_revised
    FROM (SELECT *, false AS is_revised FROM rate_card
          UNION ALL SELECT *, true FROM rate_card_revision)
), rates AS (
    SELECT * EXCLUDE (is_revised) FROM rate_rows WHERE NOT is_revised
), numbered AS MATERIALIZED (
    -- Events with an identity, and whether each is the copy of its record that is kept.
    SELECT *, row_number() OVER () AS event_no,
           row_number() OVER (PARTITION BY sid, evt_dttm, mb
                              ORDER BY ld_dttm, pid, cc1, cc2, tech, apn_nm, src_nm) = 1 AS is_kept
    FROM usage
), pairings AS (
    -- Plain costing.
    SELECT u.*, i.sim, i.start_ts, i.end_ts, r.bundle_id, r.beg_dttm, r.end_dttm, r.rt_amt,
           r.curr_cd, u.mb * r.rt_amt AS cost
    FROM numbered u, installs i, plans p, rates r
    WHERE i.profile = u.pid AND p.asset_id = i.sim AND r.bundle_id = p.bundle_id
      AND p.eff_dttm <= u.evt_dttm AND u.evt_dttm <= p.x_dttm
), installed AS MATERIALIZED (
    SELECT u.*, i.sim, i.start_ts, i.end_ts
    FROM numbered u JOIN installs i ON i.profile = u.pid
    WHERE i.start_ts <= u.evt_dttm AND u.evt_dttm < coalesce(i.end_ts, 'infinity')
), planned AS MATERIALIZED (
    SELECT u.*, p.bundle_id, p.eff_dttm
    FROM installed u JOIN plans p ON p.asset_id = u.sim AND p.bundle_id IS NOT NULL
    WHERE p.eff_dttm <= u.evt_dttm AND u.evt_dttm < coalesce(p.x_dttm, 'infinity')
), candidates AS (
    -- Corrected costing, under both rate cards.
    SELECT u.*, r.rt_amt, r.curr_cd, r.prio_nbr, r.is_revised, u.mb * r.rt_amt AS cost
    FROM planned u JOIN rate_rows r USING (bundle_id)
    WHERE u.evt_dttm::DATE BETWEEN r.beg_dttm AND coalesce(r.end_dttm, 'infinity')
      AND (r.cc1 IS NULL OR r.cc1 = u.cc1) AND (r.cc2 IS NULL OR r.cc2 = u.cc2)
      AND (r.tech_cd IS NULL OR lower(r.tech_cd) = lower(u.tech))
), winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY event_no, is_revised
        ORDER BY prio_nbr, eff_dttm DESC, start_ts DESC, bundle_id, rt_amt, curr_cd, sim) = 1
), charges AS (
    SELECT * FROM winners WHERE NOT is_revised
), plan_versions AS (
    SELECT * FROM plan_rows
    WHERE asset_id IS NOT NULL AND bundle_id IS NOT NULL AND eff_dttm IS NOT NULL
), merged_plans AS (
    SELECT * EXCLUDE (is_update),
           CASE WHEN NOT is_update THEN 'kept'
                WHEN bool_and(is_update) OVER (PARTITION BY asset_id, eff_dttm) THEN 'inserted'
                ELSE 'updated' END AS action
    FROM plan_versions
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, eff_dttm
        ORDER BY upd_dttm DESC NULLS LAST, is_update DESC, bundle_id, x_dttm, why_cd) = 1
), text_numbers AS (
    SELECT *,
           if(regexp_full_match(evt_dttm, ' *[+-]?[0-9]+ *'),
              try_cast(evt_dttm AS BIGINT), NULL) AS evt_ns,
           if(regexp_full_match(mb, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(mb AS DOUBLE)), try_cast(mb AS DOUBLE), NULL) AS mb_value,
           if(regexp_full_match(ld_dttm, ' *[+-]?[0-9]+ *'),
              try_cast(ld_dttm AS BIGINT), NULL) AS ld_ns
    FROM usage_events_text
), text_usage AS (
    SELECT *,
           CASE WHEN evt_dttm IS NOT NULL AND evt_ns IS NULL THEN 'evt_dttm'
                WHEN mb IS NOT NULL AND mb_value IS NULL THEN 'mb'
                WHEN ld_dttm IS NOT NULL AND ld_ns IS NULL THEN 'ld_dttm' END AS bad_field
    FROM text_numbers
), records AS (
    SELECT sid, evt_dttm, mb, count(*) AS copies FROM usage GROUP BY ALL
), days AS (
    SELECT evt_dttm::DATE AS event_date, count(*) AS event_count,
           coalesce(sum(mb) FILTER (NOT isnan(mb)), 0) AS total_mb
    FROM usage WHERE evt_dttm IS NOT NULL GROUP BY ALL
), sim_totals AS (
    SELECT sid, sum(mb) AS total_mb FROM usage GROUP BY ALL
)
