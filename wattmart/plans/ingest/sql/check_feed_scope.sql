-- The valid records of both feeds by state and month, against the default request.
WITH records AS (
    SELECT 'retail_feed' AS dataset, record_no, area_id, @trim(stateid) AS state, @trim(period) AS period
    FROM retail_feed WHERE @trim(sectorid) IS NOT NULL
    UNION
    SELECT 'ops_feed', record_no, area_id, @trim(location), @trim(period)
    FROM ops_feed WHERE @trim(sectorid) IS NOT NULL AND @trim(fueltypeid) IS NOT NULL
), received AS (
    SELECT dataset, upper(state) AS state_code, TRY_CAST(period || '-01' AS DATE) AS month_date,
           count(*) AS records, count(DISTINCT area_id) AS areas
    FROM records WHERE @is_state(state) AND @is_period(period)
    GROUP BY ALL
), requested AS (
    SELECT dataset, initial || chr(CAST(code AS INT)) AS state_code, CAST(month AS DATE) AS month_date
    FROM unnest(['retail_feed', 'ops_feed']) AS feeds(dataset), unnest(['Q', 'X', 'Z']) AS initials(initial),
         generate_series(ascii('A'), ascii('Q')) AS codes(code),
         generate_series(DATE '2023-01-01', DATE '2025-10-01', INTERVAL 1 MONTH) AS months(month)
)
SELECT dataset, state_code, month_date, coalesce(records, 0) AS n_records, coalesce(areas, 0) AS n_areas,
       CASE WHEN NOT regexp_full_match(state_code, '[QXZ][A-Q]') THEN 'unlisted_state'
            WHEN month_date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-10-01' THEN 'outside_months'
            WHEN records IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM received FULL JOIN requested USING (dataset, state_code, month_date)
