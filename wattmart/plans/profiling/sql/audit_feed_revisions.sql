-- The versions and real changes of each generation key that was issued more than once.
WITH versions AS (
    SELECT *, source_row_hash != lag(source_row_hash) OVER (
                  PARTITION BY area_id, period, location, sectorid, fueltypeid ORDER BY record_no
              ) AS is_change
    FROM typed_operations
)
SELECT max(record_no) AS last_record_no, area_id, period, location, sectorid, fueltypeid,
       count(*) AS n_versions,
       count(*) FILTER (is_change) AS n_changes,
       first(generation ORDER BY record_no) AS first_generation,
       last(generation ORDER BY record_no) AS last_generation
FROM versions
GROUP BY ALL
HAVING count(*) > 1
