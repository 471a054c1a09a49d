-- The main fields of the accepted retail records.
SELECT pull_id, page_offset, record_pos,
       record ->> 'period' AS period,
       record ->> 'areaid' AS areaid,
       record ->> 'stateid' AS stateid,
       record ->> 'sectorid' AS sectorid,
       record ->> 'customers' AS customers,
       record ->> 'price' AS price,
       record ->> 'revenue' AS revenue,
       record ->> 'sales' AS sales
FROM accepted_retail_records
