-- The stream ends where the batch job does.
SELECT * FROM build_supply_controls
