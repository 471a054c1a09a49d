-- Each column of the raw tables: text by its most frequent value, numbers by their distribution.
WITH cells AS (
    SELECT dataset, column_name,
           CASE cell.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(cell.data_type) END
               AS kind,
           CASE WHEN kind = 'string' THEN cell.written END AS word,
           CASE WHEN kind != 'string' THEN TRY_CAST(cell.written AS DOUBLE) END AS amount,
           count(cell.written) OVER (PARTITION BY dataset, column_name, word, amount) AS frequency
    FROM raw_table_cells
)
SELECT dataset, column_name, kind AS data_type,
       count(*) FILTER (frequency = 0) AS n_missing, n_missing / count(*) AS missing_fraction,
       count(DISTINCT word) + count(DISTINCT amount) AS n_unique,
       first(word ORDER BY frequency DESC, word) AS top_value, max(frequency) AS top_count,
       avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min_value, quantile_cont(amount, 0.25) AS p25,
       median(amount) AS median, quantile_cont(amount, 0.75) AS p75, max(amount) AS max_value
FROM cells
GROUP BY dataset, column_name, kind
