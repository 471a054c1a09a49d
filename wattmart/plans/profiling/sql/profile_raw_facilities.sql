-- The profile of the raw facilities.
SELECT * EXCLUDE (dataset) FROM raw_column_profiles WHERE dataset = 'facility_rows'
