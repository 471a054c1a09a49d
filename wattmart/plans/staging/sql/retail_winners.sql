-- The newest valid retail record of each staged key, cleaned.
SELECT area_id,
       TRY_CAST(@trim(period) || '-01' AS DATE) AS month_date,
       upper(@trim(sectorid)) AS sector_code,
       upper(@trim(stateid)) AS state_code,
       @lenient(customers) AS customers,
       @lenient(price) AS price_cents_kwh,
       @lenient(revenue) AS revenue_musd,
       @lenient(sales) AS sales_mkwh,
       record_no
FROM retail_feed
WHERE @is_state(@trim(stateid)) AND @is_period(@trim(period)) AND @trim(sectorid) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, month_date, sector_code ORDER BY record_no DESC) = 1
