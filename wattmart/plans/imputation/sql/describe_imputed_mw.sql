-- The distributions of reported, predicted and final MW.
SELECT measure, count(mw) AS n, avg(mw) AS mean, stddev_samp(mw) AS std, min(mw) AS min_value,
       quantile_cont(mw, 0.5) AS p50, quantile_cont(mw, 0.9) AS p90, quantile_cont(mw, 0.95) AS p95,
       quantile_cont(mw, 0.99) AS p99, max(mw) AS max_value
FROM cap_and_fill_mw UNPIVOT INCLUDE NULLS (mw FOR measure IN (mw_high, mw_pred, mw_final))
GROUP BY measure
