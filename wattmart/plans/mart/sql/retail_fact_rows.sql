-- The retail fact under its natural keys.
SELECT * EXCLUDE (state_code) FROM stage_retail WHERE day(month_date) = 1
