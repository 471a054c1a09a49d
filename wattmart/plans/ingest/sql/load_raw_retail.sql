-- The newest retail record per key, typed and hashed.
WITH records AS (
    SELECT DISTINCT record_no, area_id, nullif(COLUMNS(* EXCLUDE (record_no, fetched_at, area_id)), '') FROM retail_feed
)
SELECT record_no, area_id, period, stateid, statedescription, sectorid, sectorname,
       @lenient(customers) AS customers,
       @lenient(price) AS price,
       @lenient(revenue) AS revenue,
       @lenient(sales) AS sales,
       customers_units AS customerunits, price_units, revenue_units, sales_units,
       'retail_feed' AS source_name,
       @hash(period, stateid, sectorid, customers, price, revenue, sales) AS source_row_hash
FROM records
QUALIFY record_no = max(record_no) OVER (PARTITION BY area_id, period, stateid, sectorid)
