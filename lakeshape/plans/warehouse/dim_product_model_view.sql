-- dim_product in the reporting model's types.
SELECT TRY_CAST("ProductKey" AS BIGINT) AS "ProductKey", TRY_CAST("ProductAltKey" AS VARCHAR) AS "ProductAltKey", TRY_CAST("ProductName" AS VARCHAR) AS "ProductName", TRY_CAST("Category" AS VARCHAR) AS "Category", TRY_CAST("ListPrice" AS BIGINT) AS "ListPrice"
FROM dim_product
