-- State codes in the feeds that are not two letters.
SELECT dataset, cell AS code, n AS n_rows
FROM source_value_counts
WHERE column_name IN ('stateid', 'location') AND NOT @is_state(cell)
