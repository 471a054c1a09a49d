-- The frozen panel without NaN and infinities, with exposure and the logarithm of generation.
WITH cleaned AS (
    SELECT area_id, month_date, state_code, dc_count,
           @finite(COLUMNS(* EXCLUDE (area_id, month_date, state_code, dc_count)))
    FROM study_panel
)
SELECT *,
       @finite(coalesce(total_mw, 0) / nullif(res_sales_mkwh, 0)) AS dc_mw_per_res_mkwh,
       CASE WHEN generation_mwh_total > -1 THEN ln(1 + generation_mwh_total) END AS ln_generation_mwh_total
FROM cleaned
