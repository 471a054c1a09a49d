-- The panel's cells against all areas by all months.
WITH grid AS (
    SELECT count(*) FILTER (dimension = 'area') * count(*) FILTER (dimension = 'month') AS expected_cells,
           CAST(min(code) FILTER (dimension = 'month') || '-01' AS DATE) AS min_month,
           CAST(max(code) FILTER (dimension = 'month') || '-01' AS DATE) AS max_month
    FROM dimension_members
), filled AS (
    SELECT count(*) AS actual_rows, count(DISTINCT area_id) AS areas_present,
           count(DISTINCT month_date) AS months_present
    FROM refresh_analysis_panel
)
SELECT filled.*, expected_cells, 100 * actual_rows / nullif(expected_cells, 0) AS coverage_pct, min_month, max_month
FROM filled POSITIONAL JOIN grid
