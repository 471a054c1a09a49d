-- How often each value, null included, occurs in each text column of the sources.
WITH cells AS (
    SELECT 'facility_rows' AS dataset, column_name, cell
    FROM facility_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, area_id))))
    UNION ALL
    SELECT 'retail_feed', column_name, cell
    FROM retail_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_no, fetched_at, area_id))))
    UNION ALL
    SELECT 'ops_feed', column_name, cell
    FROM ops_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_no, fetched_at, area_id))))
)
SELECT dataset, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
