-- The registry after the band-median run has become current.
SELECT run_id, coalesce(run_ts, TIMESTAMP '2026-08-01') AS run_ts, coalesce(algorithm, 'unknown') AS algorithm,
       coalesce(params, '{}') AS params, coalesce(metrics, '{}') AS metrics, false AS is_current,
       (SELECT count(*) FROM impute_results AS result WHERE result.run_id = run.run_id) AS n_results
FROM impute_runs AS run
UNION ALL
SELECT '00000000-0000-4000-8000-000000000001', TIMESTAMP '2026-08-01', 'band_median', '{"random_seed":42}', '{}', true,
       count(*)
FROM band_median_fallback
WHERE mw_final >= 0
