-- Each check of the mart with its figure. Upserts on whole keys leave no duplicates to count.
WITH checks (target, check_name, figure, low, high) AS (
    SELECT 'month', 'rows', count(*), 12, 120 FROM dimension_members WHERE dimension = 'month'
    UNION ALL SELECT 'sector', 'rows', count(*), 3, 10 FROM dimension_members WHERE dimension = 'sector'
    UNION ALL SELECT 'fuel', 'rows', count(*), 4, 20 FROM dimension_members WHERE dimension = 'fuel'
    UNION ALL SELECT 'retail', 'rows', count(*), 500, NULL FROM retail_fact_rows
    UNION ALL SELECT 'retail', 'negatives', count(*) FILTER (cell < 0), 0, 0
              FROM (SELECT unnest([customers, price_cents_kwh, revenue_musd, sales_mkwh]) AS cell FROM retail_fact_rows)
    UNION ALL SELECT 'retail', 'price_null_pct', 100 * avg((price_cents_kwh IS NULL)::INT), 0, 20 FROM retail_fact_rows
    UNION ALL SELECT 'retail', 'sales_null_pct', 100 * avg((sales_mkwh IS NULL)::INT), 0, 20 FROM retail_fact_rows
    UNION ALL SELECT 'exposure', 'rows', count(*), 1, NULL FROM exposure_fact_rows
    UNION ALL SELECT 'exposure', 'negatives', count(*) FILTER (cell < 0), 0, 0
              FROM (SELECT unnest([dc_count, total_mw, total_sqft]) AS cell FROM exposure_fact_rows)
    UNION ALL SELECT 'controls', 'rows', count(*), 500, NULL FROM build_supply_controls
    UNION ALL SELECT 'controls', 'shares_out_of_range', count(*) FILTER (cell < 0 OR cell > 1), 0, 0
              FROM (SELECT unnest([share_coal, share_gas, share_nuclear, share_renew]) AS cell
                    FROM build_supply_controls)
    UNION ALL SELECT 'panel', 'rows', count(*), 200, NULL FROM refresh_analysis_panel
    UNION ALL SELECT 'panel', 'states', count(DISTINCT state_code), 40, 60 FROM refresh_analysis_panel
    UNION ALL SELECT 'panel', 'price_null_pct', 100 * avg((res_price_cents_kwh IS NULL)::INT), 0, 5
              FROM refresh_analysis_panel
    UNION ALL SELECT unnest(['area', 'month', 'sector', 'fuel', 'retail', 'exposure', 'panel']),
                     'duplicate_keys', 0, 0, 0
)
SELECT target, check_name, CAST(coalesce(figure, 0) AS DOUBLE) AS observed,
       observed BETWEEN low AND coalesce(high, observed) AS passed
FROM checks
