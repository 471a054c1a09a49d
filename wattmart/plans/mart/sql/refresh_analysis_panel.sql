-- Residential figures with exposure and supply controls, per area and month.
SELECT area_id, month_date, state_code, strftime(month_date, '%Y-%m') AS ym,
       price_cents_kwh AS res_price_cents_kwh, sales_mkwh AS res_sales_mkwh, customers AS res_customers,
       exposure.* EXCLUDE (area_id),
       generation_mwh_total, COLUMNS('^share_'), fuel_cost_proxy,
       coalesce(total_mw, 0) / nullif(sales_mkwh, 0) AS dc_mw_per_res_mkwh
FROM stage_retail
LEFT JOIN rebuild_area_exposure AS exposure USING (area_id)
LEFT JOIN build_supply_controls USING (area_id, month_date)
WHERE sector_code = 'RES' AND day(month_date) = 1
