-- The evidence of each source summed up, beside the size of its raw table.
WITH loaded(dataset, rows_loaded) AS (
    SELECT 'facility_rows', count(*) FROM load_raw_facilities
    UNION ALL SELECT 'retail_feed', count(*) FROM load_raw_retail
    UNION ALL SELECT 'ops_feed', count(*) FROM load_raw_operations
)
SELECT dataset, n_rows AS rows_read, rows_loaded, duplicate_rows, missing_cells, coalesce(codes, 0) AS listed_codes,
       CASE WHEN dataset != 'facility_rows' THEN CAST(coalesce(invalid, 0) AS BIGINT) END AS invalid_state_rows,
       CAST(measured AS BIGINT) AS measure_values
FROM source_overview
JOIN loaded USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS codes FROM frequent_codes GROUP BY dataset) USING (dataset)
LEFT JOIN (SELECT dataset, sum(n_rows) AS invalid FROM invalid_state_codes GROUP BY dataset) USING (dataset)
LEFT JOIN (SELECT dataset, sum(n) AS measured FROM describe_feed_measures GROUP BY dataset) USING (dataset)
