-- The rows that break each constraint.
WITH retail AS (
    SELECT area_id, @trim(period) AS ym, upper(@trim(sectorid)) AS sector
    FROM load_raw_retail
    WHERE @is_state(@trim(stateid)) AND regexp_full_match(ym, '[0-9]{4}-[0-9]{2}') AND sector IS NOT NULL
), operations AS (
    SELECT area_id, @trim(period) AS ym, @trim(sectorid) AS sector, @trim(fueltypeid) AS fuel
    FROM load_raw_operations
    WHERE @is_state(@trim(location)) AND regexp_full_match(ym, '[0-9]{4}-[0-9]{2}') AND fuel IS NOT NULL
), counts (target, constraint_name, violations) AS (
    SELECT 'retail', 'month_valid', count(*) FROM retail WHERE NOT @is_period(ym)
    UNION ALL SELECT 'retail', 'primary_key', count(*) - count(DISTINCT retail) FROM retail
    UNION ALL SELECT 'operations', 'month_valid', count(*) FROM operations WHERE NOT @is_period(ym)
    UNION ALL SELECT 'operations', 'sector_not_null', count(*) FROM operations WHERE sector IS NULL
    UNION ALL SELECT 'operations', 'primary_key', count(*) - count(DISTINCT operations) FROM operations
    UNION ALL SELECT 'results', 'mw_not_null', count(*) FROM impute_results WHERE mw_imputed IS NULL
    UNION ALL SELECT 'results', 'mw_not_negative', count(*) FROM impute_results WHERE mw_imputed < 0
    UNION ALL SELECT 'results', 'run_exists', count(*) FROM impute_results ANTI JOIN impute_runs USING (run_id)
    UNION ALL SELECT 'runs', 'one_current', greatest(count(*) - 1, 0) FROM impute_runs WHERE is_current
    UNION ALL SELECT 'sites', 'mw_source_known', count(*)
              FROM stored_sites WHERE mw_source NOT IN ('reported', 'imputed')
)
SELECT *, violations = 0 AS passed FROM counts
