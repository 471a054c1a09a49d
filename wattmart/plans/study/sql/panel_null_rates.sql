-- The frozen panel's columns ranked by missing cells.
WITH counts AS (
    SELECT count(*) AS n_rows, count(*) - count(COLUMNS(* EXCLUDE (dc_mw_per_res_mkwh, ln_generation_mwh_total)))
    FROM model_variables
)
SELECT column_name, n_missing, coalesce(n_missing / nullif(n_rows, 0), 0) AS missing_fraction,
       CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INTEGER) AS rank_no
FROM counts UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
