-- Validity and missing generation per day of fetching.
WITH records AS (
    SELECT DISTINCT record_no, CAST(fetched_at AS DATE) AS fetch_date, @lenient(generation) AS amount,
           @is_state(@trim(location)) AND @is_period(@trim(period))
               AND @trim(sectorid) IS NOT NULL AND @trim(fueltypeid) IS NOT NULL AS is_valid
    FROM ops_feed
)
SELECT fetch_date, count(*) AS n_records,
       count(*) FILTER (is_valid IS NOT TRUE) AS invalid_records,
       count(*) FILTER (amount IS NULL) AS null_generation,
       count(*) FILTER (amount < 0) AS negative_generation,
       100 * null_generation / n_records AS null_generation_pct
FROM records
GROUP BY fetch_date
