-- Staged generation rows with their fuel group.
SELECT *,
       CASE WHEN fuel_code ILIKE 'all' OR regexp_matches(fuel_name, '(?i)^all fuels') THEN 'total'
            WHEN regexp_matches(fuel_name, '(?i)coal') THEN 'coal'
            WHEN regexp_matches(fuel_name, '(?i)natural gas') THEN 'gas'
            WHEN regexp_matches(fuel_name, '(?i)nuclear') THEN 'nuclear'
            WHEN regexp_matches(fuel_name, '(?i)renewable|wind|solar|hydro|geothermal|biomass') THEN 'renew'
            ELSE 'other' END AS fuel_group
FROM stage_operations
