-- fact_sales_order in the reporting model's types.
SELECT TRY_CAST("SalesOrderKey" AS BIGINT) AS "SalesOrderKey", TRY_CAST("SalesOrderDateKey" AS BIGINT) AS "SalesOrderDateKey", TRY_CAST("ProductKey" AS BIGINT) AS "ProductKey", TRY_CAST("CustomerKey" AS BIGINT) AS "CustomerKey", TRY_CAST("Quantity" AS BIGINT) AS "Quantity", TRY_CAST("SalesTotal" AS BIGINT) AS "SalesTotal"
FROM fact_sales_order
