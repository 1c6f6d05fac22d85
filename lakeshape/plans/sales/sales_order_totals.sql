-- Lines, units and total per sales order.
SELECT SalesOrderKey, COUNT(*) AS lines, CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(SUM(SalesTotal) AS DECIMAL(28,0)) AS order_total
FROM fact_sales_order GROUP BY SalesOrderKey
