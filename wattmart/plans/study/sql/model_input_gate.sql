-- Each check of the frozen panel with its figure.
WITH cells AS (
    SELECT column_name, cell
    FROM model_variables UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        res_price_cents_kwh, generation_mwh_total, dc_mw_per_res_mkwh, fuel_cost_proxy,
        share_coal, share_gas, share_nuclear, share_renew
    ))
), checks (check_name, column_name, figure, most) AS (
    SELECT 'null_fraction', column_name, avg((cell IS NULL)::INT),
           CASE column_name WHEN 'res_price_cents_kwh' THEN 0.05 WHEN 'generation_mwh_total' THEN 0.1 ELSE 0.25 END
    FROM cells WHERE column_name != 'share_renew' GROUP BY column_name
    UNION ALL
    SELECT 'out_of_range', column_name, count(*) FILTER (cell < 0 OR cell > 1), 0
    FROM cells WHERE column_name LIKE 'share%' GROUP BY column_name
    UNION ALL
    SELECT 'not_positive', 'res_price_cents_kwh', count(*), 0 FROM model_variables WHERE res_price_cents_kwh <= 0
    UNION ALL
    SELECT 'bad_code', 'state_code', count(*), 0 FROM study_panel WHERE NOT regexp_full_match(state_code, '[A-Z]{2}')
    UNION ALL
    SELECT 'duplicate_keys', 'area_id', count(*) - count(DISTINCT (area_id, month_date)), 0 FROM study_panel
)
SELECT check_name, column_name, figure::DOUBLE AS observed, most::DOUBLE AS threshold, observed <= threshold AS passed
FROM checks
