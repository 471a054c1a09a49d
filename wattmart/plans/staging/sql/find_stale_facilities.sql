-- Stored facilities that the file no longer shows as operating.
SELECT site.facility_id, site.area_id, site.state_code, mw_final, mw_source,
       CASE WHEN line.facility_id IS NULL THEN 'missing'
            WHEN line.status ILIKE 'operating' THEN 'invalid'
            ELSE 'not_operating' END AS reason
FROM stored_sites AS site
LEFT JOIN last_facility_lines AS line ON line.facility_id = site.facility_id
WHERE site.facility_id NOT IN (SELECT facility_id FROM select_operating_facilities)
