-- Daily revenue, distinct orders and joined lines.
SELECT d.DateAltKey, CAST(SUM(f.SalesTotal) AS DECIMAL(28,0)) AS SalesRevenue,
       COUNT(DISTINCT f.SalesOrderKey) AS orders, COUNT(*) AS lines
FROM fact_sales_order f JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
GROUP BY d.DateAltKey
