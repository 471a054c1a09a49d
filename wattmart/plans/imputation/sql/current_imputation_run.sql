-- The current run with its model label.
SELECT run_id,
       format('{}({})', coalesce(algorithm, 'unknown'),
              coalesce(json_extract_string(CASE WHEN json_valid(params) THEN params END, '$.k'), '?'))
           AS imputation_model
FROM impute_runs
WHERE is_current
ORDER BY run_id DESC
LIMIT 1
