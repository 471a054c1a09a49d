-- Inferred and final size bands.
WITH bands (label, band, above, up_to) AS (
    VALUES ('Unknown', 1, '-inf'::DOUBLE, 0), ('Small (0–10 MW)', 2, 0, 10), ('Medium (11–50 MW)', 3, 10, 50),
           ('Large (51–100 MW)', 4, 50, 100), ('Hyperscale (101–999 MW)', 5, 100, 999),
           ('Mega campus (>1,000 MW)', 6, 999, 'inf'::DOUBLE)
)
SELECT facility_id, mw_final, sizerank, sizerank_numeric,
       bands.label AS sizerank_inferred,
       band AS sizerank_numeric_inferred,
       CASE WHEN sizerank IS NULL OR sizerank ILIKE '%unknown%' THEN bands.label ELSE sizerank END AS sizerank_final,
       coalesce(nullif(sizerank_numeric, 1), band) AS sizerank_numeric_final
FROM cap_and_fill_mw
JOIN imputation_features USING (facility_id)
JOIN bands ON coalesce(mw_final, 0) > above AND coalesce(mw_final, 0) <= up_to
