-- Generation and cost in the default states and months.
SELECT record_no, area_id, period, location, sectorid, fueltypeid, generation, cost
FROM ops_feed
WHERE location IN ('QA', 'QB', 'QC', 'QD', 'XA', 'ZA')
  AND period IN (
      SELECT strftime(unnest(generate_series(DATE '2023-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)), '%Y-%m')
  )
