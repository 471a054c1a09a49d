-- Nulls, distinct values and the most frequent value of each text column.
SELECT dataset, column_name,
       CAST(coalesce(sum(n) FILTER (cell IS NULL), 0) AS BIGINT) AS n_missing,
       n_missing / sum(n) AS missing_fraction,
       count(cell) AS n_unique,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM source_value_counts
GROUP BY dataset, column_name
