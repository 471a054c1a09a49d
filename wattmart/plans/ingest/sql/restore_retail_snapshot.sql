-- The retail feed once for each folder that holds a snapshot.
SELECT unnest(['all', 'text', 'json']) AS folder,
       unnest(['parquet', 'csv', 'json']) AS file_format,
       record_no, area_id,
       nullif(COLUMNS(['period', 'stateid', 'sectorid', 'price', 'sales']), '')
FROM retail_feed
