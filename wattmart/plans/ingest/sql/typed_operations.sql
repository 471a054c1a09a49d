-- Every distinct generation record, typed and hashed.
WITH records AS (
    SELECT DISTINCT record_no, area_id, nullif(COLUMNS(* EXCLUDE (record_no, fetched_at, area_id)), '') FROM ops_feed
)
SELECT * REPLACE (
           @lenient(consumption_for_eg) AS consumption_for_eg,
           @lenient(consumption_for_eg_btu) AS consumption_for_eg_btu,
           @lenient(cost) AS cost,
           @lenient(generation) AS generation,
           @lenient(total_consumption) AS total_consumption,
           @lenient(total_consumption_btu) AS total_consumption_btu
       ),
       'ops_feed' AS source_name,
       @hash(period, location, sectorid, fueltypeid, generation, cost, total_consumption_btu) AS source_row_hash
FROM records
