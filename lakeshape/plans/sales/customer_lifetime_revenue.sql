-- Revenue, distinct orders and first and last date key per customer key of the fact.
SELECT CustomerKey, CAST(SUM(SalesTotal) AS DECIMAL(28,0)) AS revenue, COUNT(DISTINCT SalesOrderKey) AS orders,
       MIN(SalesOrderDateKey) AS first_date_key, MAX(SalesOrderDateKey) AS last_date_key
FROM fact_sales_order GROUP BY CustomerKey
