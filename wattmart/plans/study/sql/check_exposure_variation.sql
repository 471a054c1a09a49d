-- How much clipped exposure varies within each area of the sample.
WITH areas AS (
    SELECT area_id, count(*) AS n_rows, stddev_samp(dc_mw_per_res_mkwh_w) AS within_sd,
           count(DISTINCT dc_mw_per_res_mkwh_w) > 1 AS varies
    FROM prepare_regression_sample
    GROUP BY area_id
)
SELECT *, count(*) FILTER (varies) OVER () AS areas_varying, bool_or(varies) OVER () AS passed
FROM areas
