-- The frozen panel per state and month: prices weighted by sales, supply controls by generation.
WITH weighted AS (
    SELECT *, if(res_sales_mkwh > 0, res_sales_mkwh, NULL) AS sold,
           if(generation_mwh_total > 0, generation_mwh_total, NULL) AS made
    FROM model_variables
)
SELECT state_code, month_date, count(*) AS areas,
       sum(res_sales_mkwh) AS res_sales_mkwh,
       sum(res_customers) AS res_customers,
       CAST(sum(dc_count) AS BIGINT) AS dc_count,
       sum(total_mw) AS total_mw,
       sum(generation_mwh_total) AS generation_mwh_total,
       weighted_avg(res_price_cents_kwh, sold) AS res_price_cents_kwh,
       weighted_avg(share_coal, made) AS share_coal,
       weighted_avg(share_gas, made) AS share_gas,
       weighted_avg(share_nuclear, made) AS share_nuclear,
       weighted_avg(share_renew, made) AS share_renew,
       weighted_avg(fuel_cost_proxy, made) AS fuel_cost_proxy,
       coalesce(sum(total_mw), 0) / nullif(sum(res_sales_mkwh), 0) AS dc_mw_per_res_mkwh
FROM weighted
GROUP BY state_code, month_date
