-- The utilities' largest row in each area, month and fuel group.
SELECT area_id, month_date, fuel_group,
       CASE WHEN generation_thousand_mwh > 0 THEN 1000 * generation_thousand_mwh ELSE 0 END AS generation_mwh,
       cost
FROM grouped_fuel_rows
WHERE ops_sector_id = '1' AND fuel_group != 'other'
QUALIFY row_number() OVER (
    PARTITION BY area_id, month_date, fuel_group ORDER BY generation_mwh DESC, cost DESC NULLS LAST
) = 1
