-- Reported MW per area once every line has arrived.
SELECT area_id, count(*) AS dc_count, sum(mw_high) AS total_mw, avg(mw_high) AS avg_mw,
       sum(facility_size_sqft) AS total_sqft
FROM select_operating_facilities
WHERE mw_high IS NOT NULL
GROUP BY area_id
