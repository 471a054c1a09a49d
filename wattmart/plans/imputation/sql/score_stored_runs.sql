-- Each run's errors against the MW reported since.
WITH pairs AS (
    SELECT run_id, mw_high, mw_imputed - mw_high AS miss
    FROM backfill_imputation_results JOIN imputation_features USING (facility_id)
    WHERE is_valid AND is_train
), scores AS (
    SELECT run_id, run_ts, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           CASE WHEN count(DISTINCT mw_high) > 1 THEN 1 - sum(miss * miss) / regr_sxx(mw_high, mw_high) END AS r2
    FROM impute_runs LEFT JOIN pairs USING (run_id)
    GROUP BY run_id, run_ts
)
SELECT * EXCLUDE (run_ts),
       n > 0 AND row_number() OVER (ORDER BY rmse NULLS LAST, run_ts NULLS FIRST, run_id) = 1 AS is_best
FROM scores
