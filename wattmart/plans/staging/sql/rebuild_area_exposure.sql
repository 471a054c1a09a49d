-- Facilities, MW and floor area per area.
SELECT area_id, count(*) AS dc_count, sum(mw_final) AS total_mw, sum(facility_size_sqft) AS total_sqft,
       total_mw / dc_count AS avg_mw,
       100000 * total_mw / nullif(total_sqft, 0) AS mw_per_100k_sqft
FROM stage_operating_facilities
GROUP BY area_id
