-- Product pairs bought in the same order, in at least five orders.
WITH b AS (SELECT DISTINCT SalesOrderKey, ProductKey FROM fact_sales_order)
SELECT x.ProductKey AS product_a, y.ProductKey AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.SalesOrderKey = y.SalesOrderKey AND x.ProductKey < y.ProductKey
GROUP BY 1, 2 HAVING COUNT(*) >= 5
