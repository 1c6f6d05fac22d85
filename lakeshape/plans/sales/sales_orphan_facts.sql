-- Fact rows lacking a date or a customer match.
SELECT f.*, NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.DateKey = f.SalesOrderDateKey) AS missing_date,
       NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.CustomerKey = f.CustomerKey) AS missing_customer
FROM fact_sales_order f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.DateKey = f.SalesOrderDateKey)
   OR NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.CustomerKey = f.CustomerKey)
