-- Raw facilities with clean attributes.
SELECT facility_id, upper(@strip(state)) AS state,
       @strip(COLUMNS(['status', 'status_detail', 'purpose', 'power_source', 'cooling_type', 'cooling_source'])),
       @strip(dedicated_power_plant) AS dedicated_power_plant,
       lat, long, facility_size_sqft,
       @feature(property_size_acres) AS property_size_acres,
       @feature(number_of_generators) AS number_of_generators,
       @feature(number_of_buildings) AS number_of_buildings,
       mw_high, sizerank, sizerank_numeric
FROM load_raw_facilities
WHERE facility_id IS NOT NULL AND @is_state(@strip(state))
