-- Every area in every month of the frozen panel's span.
WITH cells AS (
    SELECT area_id, CAST(date_trunc('month', month_date) AS DATE) AS month_date,
           count(@finite(res_price_cents_kwh)) AS prices
    FROM study_panel
    GROUP BY ALL
), grid AS (
    SELECT area_id,
           CAST(unnest((SELECT generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH) FROM cells)) AS DATE)
               AS month_date
    FROM (SELECT DISTINCT area_id FROM cells)
)
SELECT area_id, month_date, year(month_date)::INT AS year, month(month_date)::INT AS month,
       strftime(month_date, '%Y-%m') AS ym, prices IS NOT NULL AS has_row, coalesce(prices > 0, false) AS has_price
FROM grid LEFT JOIN cells USING (area_id, month_date)
