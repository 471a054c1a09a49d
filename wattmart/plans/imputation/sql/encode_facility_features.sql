-- Median-filled numbers, and the indicators that are set.
SELECT facility_id, feature,
       coalesce(amount, median(amount) FILTER (is_train) OVER (PARTITION BY feature)) AS feature_value
FROM imputation_features UNPIVOT INCLUDE NULLS (
    amount FOR feature IN (
        facility_size_sqft, property_size_acres, number_of_generators, number_of_buildings, lat, long
    )
)
QUALIFY count(amount) FILTER (is_train) OVER (PARTITION BY feature) > 0
UNION ALL
SELECT facility_id, feature || '=' || category, 1
FROM imputation_features UNPIVOT (
    category FOR feature IN (state, purpose, power_source, cooling_type, cooling_source, dedicated_power_plant)
)
QUALIFY bool_or(is_train) OVER (PARTITION BY feature, category)
