-- The results of current runs and of runs that were never registered.
SELECT result.* EXCLUDE (inserted_at), run.run_id IS NULL AS is_orphan
FROM impute_results AS result
LEFT JOIN impute_runs AS run ON run.run_id = result.run_id
WHERE run.run_id IS NULL OR run.is_current
