-- The facilities that operate and have usable keys.
SELECT * EXCLUDE (state), upper(state) AS state_code
FROM last_facility_lines
WHERE status ILIKE 'operating' AND @is_state(state) AND area_id IS NOT NULL
