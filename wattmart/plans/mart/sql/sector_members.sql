-- The sector dimension after an upsert, with the key that each member had before.
WITH names AS (
    SELECT upper(@trim(sectorid)) AS sector_code, max(sectorname) AS given FROM load_raw_retail GROUP BY ALL
), incoming AS (
    SELECT DISTINCT sector_code,
           coalesce(given, MAP {
               'RES': 'Residential', 'COM': 'Commercial', 'IND': 'Industrial', 'TRA': 'Transportation', 'OTH': 'Other'
           }[sector_code]) AS incoming_name
    FROM stage_retail LEFT JOIN names USING (sector_code)
)
SELECT sector_code, coalesce(incoming_name, sector_name) AS sector_name,
       sector_sk IS NULL AS is_new, sector_sk AS stored_sk
FROM incoming FULL JOIN stored_sectors USING (sector_code)
QUALIFY row_number() OVER (PARTITION BY sector_code ORDER BY sector_sk) = 1
