-- The newest valid generation record of each staged key, cleaned.
SELECT area_id,
       TRY_CAST(@trim(period) || '-01' AS DATE) AS month_date,
       @trim(sectorid) AS ops_sector_id,
       @trim(fueltypeid) AS fuel_code,
       upper(@trim(location)) AS state_code,
       @trim(fueltypedescription) AS fuel_name,
       @lenient(generation) AS generation_thousand_mwh,
       @lenient(cost) AS cost,
       @trim(cost_units) AS cost_units,
       @lenient(consumption_for_eg_btu) AS consumption_for_eg_btu,
       @lenient(total_consumption_btu) AS total_consumption_btu
FROM ops_feed
WHERE @is_state(@trim(location)) AND @is_period(@trim(period)) AND ops_sector_id IS NOT NULL AND fuel_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, month_date, ops_sector_id, fuel_code ORDER BY record_no DESC) = 1
