-- Rows, repeated rows and null cells of each source.
WITH records AS (
    SELECT 'facility_rows' AS dataset, to_json(source) AS record
    FROM (SELECT * EXCLUDE (line_no) FROM facility_rows) AS source
    UNION ALL
    SELECT 'retail_feed', to_json(source) FROM (SELECT * EXCLUDE (record_no, fetched_at) FROM retail_feed) AS source
    UNION ALL
    SELECT 'ops_feed', to_json(source) FROM (SELECT * EXCLUDE (record_no, fetched_at) FROM ops_feed) AS source
)
SELECT dataset,
       count(*) AS n_rows,
       max(len(json_keys(record))) AS n_cols,
       count(*) - count(DISTINCT record) AS duplicate_rows,
       CAST(sum(len(list_filter(json_type(record, '$.*'), lambda kind: kind = 'NULL'))) AS BIGINT) AS missing_cells,
       missing_cells / (n_rows * n_cols) AS missing_fraction
FROM records
GROUP BY dataset
