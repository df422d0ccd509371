WITH quotes AS (
    SELECT upper(curr_cd) AS currency, eur_per_unit,
           make_timestamp(quote_dttm // 1000 - (quote_dttm % 1000 < 0)::INT)::DATE AS quoted_on,
           upd_dttm // 1000 - (upd_dttm % 1000 < 0)::INT AS written
    FROM exchange_rates WHERE eur_per_unit > 0 AND isfinite(eur_per_unit)
), converted AS (
    SELECT evt_dttm, cost, upper(c.curr_cd) AS code,
           if(upper(c.curr_cd) = 'EUR', 1, eur_per_unit) AS factor
    FROM charges c LEFT JOIN quotes ON currency = upper(c.curr_cd) AND quoted_on <= evt_dttm::DATE
    WHERE is_kept
    QUALIFY row_number() OVER (
        PARTITION BY event_no ORDER BY quoted_on DESC, written DESC NULLS LAST, eur_per_unit) = 1
)
SELECT date_trunc('month', evt_dttm)::DATE AS month, code AS curr_cd, count(*) AS event_count,
       count(*) - count(factor) AS unconverted_events, sum(cost) AS total_cost,
       sum(cost * factor) AS cost_eur, sum(sum(cost * factor)) OVER () AS grand_total_eur
FROM converted GROUP BY 1, 2
