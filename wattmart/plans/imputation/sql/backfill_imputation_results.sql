-- Every stored result with its estimate recovered.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(diagnostics) THEN diagnostics END AS doc FROM impute_results
), places AS (
    SELECT *,
           @finite(mw_imputed) AS stored,
           @finite(mw_pred) AS predicted,
           @decimal(json_extract_string(doc, '$.mw_final')) AS json_final,
           @decimal(json_extract_string(doc, '$.mw_pred')) AS json_predicted,
           coalesce(stored, predicted, json_final, json_predicted) AS estimate
    FROM parsed
)
SELECT run_id, facility_id, estimate AS mw_imputed,
       CASE WHEN stored IS NOT NULL THEN 'mw_imputed'
            WHEN predicted IS NOT NULL THEN 'mw_pred'
            WHEN json_final IS NOT NULL THEN 'json_mw_final'
            WHEN json_predicted IS NOT NULL THEN 'json_mw_pred' END AS filled_from,
       mw_pred, coalesce(diagnostics, '{}') AS diagnostics, coalesce(estimate >= 0, false) AS is_valid
FROM places
