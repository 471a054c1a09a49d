-- The model variables overall and by whether an area has data centers.
WITH cells AS (
    SELECT variable, cell, cell IS NULL AS is_missing,
           unnest(['Overall', if(dc_count > 0, 'Has DC in area', 'No DC in area')]) AS group_name
    FROM model_variables UNPIVOT INCLUDE NULLS (cell FOR variable IN (
        res_price_cents_kwh, dc_mw_per_res_mkwh, ln_generation_mwh_total,
        share_coal, share_gas, share_nuclear, fuel_cost_proxy
    ))
), declared AS (
    SELECT DISTINCT variable, unnest(['Overall', 'Has DC in area', 'No DC in area']) AS group_name FROM cells
)
SELECT variable, group_name, count(cell) AS n, 100 * avg(is_missing::INT) AS pct_missing,
       avg(cell) AS mean, stddev_samp(cell) AS std, min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25,
       median(cell) AS median, quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM declared LEFT JOIN cells USING (variable, group_name)
GROUP BY ALL
