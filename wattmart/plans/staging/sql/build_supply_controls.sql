-- Generation, shares and the cost index per area and month.
WITH cells AS (
    SELECT area_id, month_date,
           greatest(sum(generation_mwh) FILTER (fuel_group = 'total'),
                    sum(generation_mwh) FILTER (fuel_group != 'total'))
               AS total,
           map(list(fuel_group), list(generation_mwh)) AS mwh,
           sum(generation_mwh * z) FILTER (fuel_group IN ('gas', 'coal')) AS weighted_z
    FROM fuel_cost_scores
    GROUP BY ALL
)
SELECT area_id, month_date, total AS generation_mwh_total,
       mwh['coal'] AS generation_mwh_coal,
       mwh['gas'] AS generation_mwh_gas,
       mwh['nuclear'] AS generation_mwh_nuclear,
       mwh['renew'] AS generation_mwh_renew,
       coalesce(mwh['coal'], 0) / nullif(total, 0) AS share_coal,
       coalesce(mwh['gas'], 0) / nullif(total, 0) AS share_gas,
       coalesce(mwh['nuclear'], 0) / nullif(total, 0) AS share_nuclear,
       coalesce(mwh['renew'], 0) / nullif(total, 0) AS share_renew,
       coalesce(weighted_z / nullif(total, 0), 0) AS fuel_cost_proxy
FROM cells
