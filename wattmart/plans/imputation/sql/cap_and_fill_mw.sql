-- The current run's predictions, capped and used where no MW is reported.
WITH predictions AS (
    SELECT facility_id, @finite(mw_pred) AS raw_pred FROM impute_results JOIN current_imputation_run USING (run_id)
)
SELECT facility_id, is_train, mw_high, raw_pred,
       1.5 * quantile_cont(mw_high, 0.995) FILTER (is_train) OVER () AS mw_cap,
       CASE WHEN raw_pred < 0 THEN 0 WHEN raw_pred > mw_cap THEN mw_cap ELSE raw_pred END AS mw_pred,
       CASE WHEN is_train THEN mw_high ELSE mw_pred END AS mw_final
FROM imputation_features LEFT JOIN predictions USING (facility_id)
