-- Nulls, values out of range and the mean of each fuel share.
SELECT share,
       100 * (count(*) - count(amount)) / count(*) AS null_pct,
       count(*) FILTER (amount < 0 OR amount > 1) AS out_of_range,
       avg(amount) AS mean_share
FROM build_supply_controls
UNPIVOT INCLUDE NULLS (amount FOR share IN (share_coal, share_gas, share_nuclear, share_renew))
GROUP BY share
