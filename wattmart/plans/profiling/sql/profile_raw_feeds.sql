-- The profiles of both raw feeds.
SELECT * FROM raw_column_profiles WHERE dataset != 'facility_rows'
