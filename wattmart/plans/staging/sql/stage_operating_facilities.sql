-- The stored facilities with reported and then imputed ones merged in.
WITH incoming AS (
    SELECT facility.* EXCLUDE (mw_high), mw_high AS mw_reported, site.mw_imputed, mw_high AS mw_final,
           'reported' AS mw_source, NULL AS imputation_model
    FROM select_operating_facilities AS facility
    LEFT JOIN stored_sites AS site USING (facility_id)
    WHERE mw_high IS NOT NULL
    UNION ALL
    SELECT facility.* EXCLUDE (mw_high), NULL, mw_imputed, mw_imputed, 'imputed', imputation_model
    FROM select_operating_facilities AS facility
    JOIN current_run_estimates USING (facility_id)
    WHERE facility_id NOT IN (SELECT facility_id FROM stored_sites WHERE mw_source = 'reported')
)
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * EXCLUDE (imputation_notes, updated_at) FROM stored_sites ANTI JOIN incoming USING (facility_id)
