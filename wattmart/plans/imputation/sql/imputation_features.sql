-- Label and features of the operating facilities.
SELECT facility_id, coalesce(mw_high > 0, false) AS is_train, mw_high,
       CASE WHEN is_train THEN ln(1 + mw_high) END AS label,
       facility_size_sqft, property_size_acres, number_of_generators, number_of_buildings, lat, long,
       coalesce(nullif(COLUMNS([
           'state', 'purpose', 'power_source', 'cooling_type', 'cooling_source', 'dedicated_power_plant'
       ]), ''), 'UNKNOWN'),
       sizerank, sizerank_numeric
FROM standardize_facilities
WHERE status ILIKE 'operating'
