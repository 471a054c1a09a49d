-- Each fuel code and name with its group.
SELECT fuel_code, coalesce(fuel_name, '') AS fuel_name, fuel_group, count(*) AS n_rows
FROM grouped_fuel_rows
GROUP BY ALL
