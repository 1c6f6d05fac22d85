-- fact_sales_order summarized by the model's default rules.
SELECT CAST(SUM("SalesOrderKey") AS BIGINT) AS "SalesOrderKey", CAST(SUM("SalesOrderDateKey") AS BIGINT) AS "SalesOrderDateKey", CAST(SUM("ProductKey") AS BIGINT) AS "ProductKey", CAST(SUM("CustomerKey") AS BIGINT) AS "CustomerKey", CAST(SUM("Quantity") AS BIGINT) AS "Quantity", CAST(SUM("SalesTotal") AS BIGINT) AS "SalesTotal"
FROM fact_sales_order
