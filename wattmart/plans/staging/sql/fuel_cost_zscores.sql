-- Gas and coal costs with their scores, per area and month.
SELECT area_id, month_date,
       any_value(cost) FILTER (fuel_group = 'gas') AS cost_gas,
       any_value(cost) FILTER (fuel_group = 'coal') AS cost_coal,
       any_value(z) FILTER (fuel_group = 'gas') AS z_cost_gas,
       any_value(z) FILTER (fuel_group = 'coal') AS z_cost_coal
FROM fuel_cost_scores
GROUP BY ALL
