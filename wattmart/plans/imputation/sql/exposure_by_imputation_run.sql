-- Reported and estimated MW of every area under every run.
WITH facilities AS (
    SELECT facility_id, area_id, mw_high, unnest((SELECT list(run_id) FROM impute_runs)) AS run_id
    FROM select_operating_facilities
), resolved AS (
    SELECT run_id, area_id, mw_high, CASE WHEN mw_high IS NULL AND is_valid THEN mw_imputed END AS estimate
    FROM facilities LEFT JOIN backfill_imputation_results USING (run_id, facility_id)
)
SELECT run_id, area_id,
       count(mw_high) AS reported_count, coalesce(sum(mw_high), 0) AS reported_mw,
       count(estimate) AS imputed_count, coalesce(sum(estimate), 0) AS imputed_mw,
       count(*) FILTER (mw_high IS NULL AND estimate IS NULL) AS unresolved_count,
       reported_mw + imputed_mw AS total_mw,
       imputed_mw / nullif(total_mw, 0) AS imputed_share
FROM resolved
GROUP BY run_id, area_id
