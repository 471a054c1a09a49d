-- Each facility's last line, typed and hashed.
WITH lines AS (
    SELECT line_no, area_id, nullif(COLUMNS(* EXCLUDE (line_no, area_id)), '') FROM facility_rows
)
SELECT * EXCLUDE (facility_size_sq_ft) REPLACE (
           @strict(lat) AS lat,
           @strict(long) AS long,
           @strict(mw_high) AS mw_high,
           TRY_CAST(round_even(@strict(sizerank_numeric), 0) AS INTEGER) AS sizerank_numeric
       ),
       @strict(facility_size_sq_ft) AS facility_size_sqft,
       'facility_rows' AS source_name,
       @hash(facility_id, name, state, county, city, lat, long, status, mw_high, sizerank, facility_size_sq_ft)
           AS source_row_hash
FROM lines
QUALIFY line_no = max(line_no) OVER (PARTITION BY facility_id)
