-- The last raw row of each trimmed facility id, with its text trimmed.
SELECT @trim(COLUMNS(['facility_id', 'name', 'state', 'county', 'city', 'status', 'status_detail', 'sizerank'])),
       area_id, lat, long, facility_size_sqft, sizerank_numeric, mw_high
FROM load_raw_facilities AS raw
WHERE @trim(raw.facility_id) IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY @trim(raw.facility_id))
