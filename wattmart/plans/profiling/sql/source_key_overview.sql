-- Repeated and null keys of each source, with its fifteen emptiest columns.
WITH keys AS (
    SELECT 'facility_rows' AS dataset, count(*) AS n, facility_id IS NULL AS has_null
    FROM facility_rows GROUP BY facility_id
    UNION ALL
    SELECT 'retail_feed', count(*), (area_id || period || stateid || sectorid) IS NULL
    FROM retail_feed GROUP BY area_id, period, stateid, sectorid
    UNION ALL
    SELECT 'ops_feed', count(*), (area_id || period || location || sectorid || fueltypeid) IS NULL
    FROM ops_feed GROUP BY area_id, period, location, sectorid, fueltypeid
), missing AS (
    SELECT dataset, column_name, n_missing FROM profile_raw_sources
    UNION ALL SELECT 'facility_rows', 'area_id', count(*) - count(area_id) FROM facility_rows
    UNION ALL SELECT 'facility_rows', 'line_no', 0
    UNION ALL SELECT 'retail_feed', unnest(['record_no', 'fetched_at', 'area_id']), 0
    UNION ALL SELECT 'ops_feed', unnest(['record_no', 'fetched_at', 'area_id']), 0
), emptiest AS (
    SELECT dataset, array_to_string(list(column_name ORDER BY n_missing DESC, column_name)[1:15], ',') AS most_missing
    FROM missing
    GROUP BY dataset
)
SELECT dataset,
       CAST(sum(n) AS BIGINT) AS n_rows,
       count(*) FILTER (n > 1) AS duplicate_groups,
       CAST(sum(n - 1) AS BIGINT) AS surplus_rows,
       CAST(coalesce(sum(n) FILTER (has_null), 0) AS BIGINT) AS null_key_rows,
       most_missing
FROM keys JOIN emptiest USING (dataset)
GROUP BY dataset, most_missing
