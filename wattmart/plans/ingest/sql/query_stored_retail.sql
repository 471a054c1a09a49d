-- Residential totals by state and month.
SELECT state_code, month_date, count(*) AS areas,
       sum(@finite(customers)) AS customers,
       sum(@finite(revenue_musd)) AS revenue_musd,
       sum(@finite(sales_mkwh)) AS sales_mkwh
FROM stored_retail
WHERE sector_code = 'RES' AND month_date BETWEEN DATE '2023-01-01' AND DATE '2025-10-01'
GROUP BY ALL
