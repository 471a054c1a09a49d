-- The current run's estimates for operating facilities without MW.
SELECT facility_id, area_id, run_id, mw_imputed, imputation_model
FROM select_operating_facilities
JOIN backfill_imputation_results USING (facility_id)
JOIN current_imputation_run USING (run_id)
WHERE mw_high IS NULL AND is_valid
