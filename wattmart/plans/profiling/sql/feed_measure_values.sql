-- Every value of the feeds' main measures, null where it is no number.
SELECT 'retail_feed' AS dataset, measure, @lenient(cell) AS amount
FROM retail_feed UNPIVOT INCLUDE NULLS (cell FOR measure IN (price, sales, revenue, customers))
UNION ALL
SELECT 'ops_feed', measure, @lenient(cell)
FROM ops_feed UNPIVOT INCLUDE NULLS (
    cell FOR measure IN (generation, cost, consumption_for_eg_btu, total_consumption_btu)
)
