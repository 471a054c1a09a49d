-- Every source cell of the three raw tables, as text and with its column's type.
WITH facilities AS (SELECT * EXCLUDE (line_no, source_name, source_row_hash) FROM load_raw_facilities),
     retail AS (SELECT * EXCLUDE (record_no, source_name, source_row_hash) FROM load_raw_retail),
     operations AS (SELECT * EXCLUDE (record_no, source_name, source_row_hash) FROM load_raw_operations)
SELECT 'facility_rows' AS dataset, *
FROM (SELECT {'data_type': typeof(COLUMNS(*)), 'written': CAST(COLUMNS(*) AS VARCHAR)} FROM facilities)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'retail_feed', *
FROM (SELECT {'data_type': typeof(COLUMNS(*)), 'written': CAST(COLUMNS(*) AS VARCHAR)} FROM retail)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'ops_feed', *
FROM (SELECT {'data_type': typeof(COLUMNS(*)), 'written': CAST(COLUMNS(*) AS VARCHAR)} FROM operations)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
