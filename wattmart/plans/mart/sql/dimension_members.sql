-- The members of all four dimensions, with the key that each had before.
WITH cells AS (
    SELECT area_id, month_date FROM stage_retail
    UNION ALL BY NAME SELECT area_id, month_date FROM build_supply_controls
    UNION ALL BY NAME SELECT area_id FROM stage_operating_facilities
    UNION ALL BY NAME SELECT area_id, area_sk FROM stored_areas
)
SELECT 'area' AS dimension, CAST(area_id AS VARCHAR) AS code, CAST(NULL AS VARCHAR) AS label, min(area_sk) AS stored_sk
FROM cells
GROUP BY area_id
UNION ALL
SELECT 'month',
       strftime(
           unnest(generate_series(date_trunc('month', min(month_date)), max(month_date), INTERVAL 1 MONTH)), '%Y-%m'
       ),
       NULL, NULL
FROM cells
UNION ALL
SELECT 'sector', sector_code, sector_name, stored_sk FROM sector_members
UNION ALL
SELECT 'fuel', unnest(['TOTAL', 'COAL', 'GAS', 'NUCLEAR', 'RENEW']),
       unnest(['Total', 'Coal', 'Natural gas', 'Nuclear', 'Renewable']) || ' generation',
       NULL
