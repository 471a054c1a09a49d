-- The full panel, marked against the residential figures that were known before 2025.
WITH known AS (
    SELECT area_id, TRY_CAST(@trim(period) || '-01' AS DATE) AS month_date, record_no,
           [@lenient(price), @lenient(sales), @lenient(customers)] AS figures
    FROM retail_feed
    WHERE fetched_at < TIMESTAMP '2025-01-01' AND upper(@trim(sectorid)) = 'RES'
      AND @is_state(@trim(stateid)) AND @is_period(@trim(period))
    UNION ALL
    SELECT area_id, month_date, NULL, [price_cents_kwh, sales_mkwh, customers]
    FROM stored_retail
    WHERE sector_code = 'RES'
), earlier AS (
    SELECT area_id, month_date, first(figures ORDER BY record_no DESC NULLS LAST) AS figures FROM known GROUP BY ALL
)
SELECT panel.*,
       CASE WHEN figures IS NULL THEN 'new'
            WHEN figures IS DISTINCT FROM [res_price_cents_kwh, res_sales_mkwh, res_customers] THEN 'revised'
            ELSE 'same' END AS change_kind
FROM refresh_analysis_panel AS panel LEFT JOIN earlier USING (area_id, month_date)
