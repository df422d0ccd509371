SELECT * EXCLUDE (is_update) FROM plan_versions
QUALIFY row_number() OVER (
    PARTITION BY asset_id
    ORDER BY eff_dttm DESC, upd_dttm DESC NULLS LAST, bundle_id, x_dttm, why_cd) = 1
