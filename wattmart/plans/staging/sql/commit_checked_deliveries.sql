-- What each generation delivery offers, what it breaks, and how many staged rows it supplies if it breaks nothing.
WITH raw_rows AS (
    SELECT DISTINCT area_id, fetched_at, period, location, nullif(sectorid, '') AS sectorid, fueltypeid FROM ops_feed
), offered AS (
    SELECT area_id, fetched_at, count(*) AS n,
           count(*) FILTER (NOT @is_period(@trim(period))) AS months,
           count(*) FILTER (@trim(sectorid) IS NULL) AS sectors,
           count(*) - count(DISTINCT [@trim(period), @trim(sectorid), @trim(fueltypeid)]) AS doubled
    FROM raw_rows
    WHERE @is_state(@trim(location)) AND regexp_full_match(@trim(period), '[0-9]{4}-[0-9]{2}')
          AND @trim(fueltypeid) IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT area_id, fetched_at, n_records, coalesce(n, 0) AS n_offered, coalesce(months, 0) AS bad_months,
           coalesce(sectors, 0) AS null_sectors, coalesce(doubled, 0) AS doubled_keys,
           bad_months + null_sectors + doubled_keys = 0 AS accepted
    FROM (SELECT area_id, fetched_at, count(DISTINCT record_no) AS n_records FROM ops_feed GROUP BY ALL)
    LEFT JOIN offered USING (area_id, fetched_at)
), winners AS (
    SELECT area_id, arg_max(fetched_at, record_no) AS fetched_at
    FROM ops_feed JOIN judged USING (area_id, fetched_at)
    WHERE accepted AND @is_state(@trim(location)) AND @is_period(@trim(period))
          AND @trim(sectorid) IS NOT NULL AND @trim(fueltypeid) IS NOT NULL
    GROUP BY area_id, @trim(period), @trim(sectorid), @trim(fueltypeid)
)
SELECT judged.*, coalesce(staged, 0) AS n_staged
FROM judged
LEFT JOIN (SELECT area_id, fetched_at, count(*) AS staged FROM winners GROUP BY ALL) USING (area_id, fetched_at)
