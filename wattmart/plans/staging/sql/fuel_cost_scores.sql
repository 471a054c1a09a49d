-- The best rows with their cost standardised within the fuel group.
SELECT *,
       CASE WHEN min(cost) OVER fuel < max(cost) OVER fuel
            THEN (cost - avg(cost) OVER fuel) / stddev_pop(cost) OVER fuel END AS z
FROM best_fuel_rows
WINDOW fuel AS (PARTITION BY fuel_group)
