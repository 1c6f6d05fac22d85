-- Rows of fact_sales_order meeting every rule, in the declared types.
SELECT CAST("SalesOrderKey" AS INTEGER) AS "SalesOrderKey", CAST("SalesOrderDateKey" AS INTEGER) AS "SalesOrderDateKey", CAST("ProductKey" AS INTEGER) AS "ProductKey", CAST("CustomerKey" AS INTEGER) AS "CustomerKey", CAST("Quantity" AS INTEGER) AS "Quantity", CAST("SalesTotal" AS DECIMAL(18,0)) AS "SalesTotal"
FROM fact_sales_order
WHERE NOT (coalesce("SalesOrderKey" IS NULL, false) OR coalesce("SalesOrderDateKey" IS NULL, false) OR coalesce("ProductKey" IS NULL, false) OR coalesce("CustomerKey" IS NULL, false) OR coalesce("SalesOrderKey" NOT BETWEEN -2147483648 AND 2147483647, false) OR coalesce("ProductKey" NOT BETWEEN -2147483648 AND 2147483647, false) OR coalesce("CustomerKey" NOT BETWEEN -2147483648 AND 2147483647, false))
