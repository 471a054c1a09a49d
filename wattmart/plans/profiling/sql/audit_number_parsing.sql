-- Each number text of the facility file under every parsing rule.
SELECT column_name, cell AS raw_text, n AS n_cells,
       @lenient(cell) AS lenient_value,
       @strict(cell) AS strict_value,
       @feature(cell) AS feature_value,
       TRY_CAST(round_even(strict_value, 0) AS BIGINT) AS integer_value,
       coalesce(abs(strict_value - integer_value) > 1e-9, false) AS was_rounded
FROM source_value_counts
WHERE dataset = 'facility_rows' AND cell IS NOT NULL
  AND column_name IN ('lat', 'long', 'mw_high', 'sizerank_numeric', 'facility_size_sq_ft',
                      'property_size_acres', 'number_of_generators', 'number_of_buildings')
