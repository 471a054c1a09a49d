-- Complete cases, with exposure clipped to its 1st and 99th percentile over all priced rows.
WITH priced AS (
    SELECT *, quantile_cont(dc_mw_per_res_mkwh, [0.01, 0.99]) OVER () AS bounds
    FROM model_variables
    WHERE res_price_cents_kwh IS NOT NULL
)
SELECT area_id, month_date, res_price_cents_kwh, dc_mw_per_res_mkwh,
       least(greatest(dc_mw_per_res_mkwh, bounds[1]), bounds[2]) AS dc_mw_per_res_mkwh_w,
       ln_generation_mwh_total, share_coal, share_gas, share_nuclear, fuel_cost_proxy
FROM priced
WHERE dc_mw_per_res_mkwh + ln_generation_mwh_total + share_coal + share_gas + share_nuclear + fuel_cost_proxy
      IS NOT NULL
