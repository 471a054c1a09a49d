-- The ten states with the most MW.
WITH totals AS (
    SELECT state_code, count(*) AS facilities,
           count(*) FILTER (isnan(mw_final) IS NOT FALSE) AS mw_final_nulls,
           coalesce(sum(mw_final) FILTER (NOT isnan(mw_final)), 0) AS total_mw
    FROM stage_operating_facilities
    GROUP BY state_code
)
SELECT CAST(row_number() OVER (ORDER BY total_mw DESC, state_code) AS INTEGER) AS rank_no, *
FROM totals
QUALIFY rank_no <= 10
