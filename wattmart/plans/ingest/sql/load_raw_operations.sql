-- The newest generation record per key.
SELECT *
FROM typed_operations
QUALIFY record_no = max(record_no) OVER (PARTITION BY area_id, period, location, sectorid, fueltypeid)
