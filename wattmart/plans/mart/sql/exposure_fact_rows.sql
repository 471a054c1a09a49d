-- The exposure fact under its natural key.
SELECT *, area_id NOT IN (SELECT area_id FROM stored_areas) AS is_new_area FROM rebuild_area_exposure
