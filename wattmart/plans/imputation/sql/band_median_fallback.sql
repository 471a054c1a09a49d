-- Estimates completed by the median of the size band, or else of all facilities.
WITH medians AS (
    SELECT facility_id, is_train, sizerank_final, capped.mw_final AS modelled,
           median(mw_high) OVER (PARTITION BY sizerank_final) AS in_band,
           median(mw_high) OVER () AS overall
    FROM cap_and_fill_mw AS capped JOIN reconcile_size_bands USING (facility_id)
)
SELECT facility_id, sizerank_final, coalesce(modelled, in_band, overall) AS mw_final,
       CASE WHEN modelled IS NOT NULL THEN 'model' WHEN in_band IS NOT NULL THEN 'band_median' ELSE 'overall_median' END
           AS filled_by
FROM medians
WHERE NOT is_train
