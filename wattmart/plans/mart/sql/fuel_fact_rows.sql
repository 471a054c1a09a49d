-- The generation fact under its natural keys.
SELECT area_id, month_date, upper(replace(measure, 'generation_mwh_', '')) AS fuel_code, generation_mwh,
       CASE WHEN fuel_code = 'TOTAL' THEN fuel_cost_proxy END AS fuel_cost_proxy
FROM build_supply_controls UNPIVOT INCLUDE NULLS (generation_mwh FOR measure IN (COLUMNS('^generation_mwh_')))
