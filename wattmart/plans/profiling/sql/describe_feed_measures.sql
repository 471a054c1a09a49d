-- The distribution of each main measure.
SELECT dataset, measure, count(amount) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min_value,
       quantile_cont(amount, 0.01) AS p01, quantile_cont(amount, 0.05) AS p05, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.95) AS p95, quantile_cont(amount, 0.99) AS p99, max(amount) AS max_value
FROM feed_measure_values
GROUP BY ALL
