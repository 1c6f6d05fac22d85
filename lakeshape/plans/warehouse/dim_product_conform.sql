-- Rows of dim_product meeting every rule, in the declared types.
SELECT CAST("ProductKey" AS INTEGER) AS "ProductKey", CAST("ProductAltKey" AS VARCHAR) AS "ProductAltKey", CAST("ProductName" AS VARCHAR) AS "ProductName", CAST("Category" AS VARCHAR) AS "Category", CAST("ListPrice" AS DECIMAL(18,0)) AS "ListPrice"
FROM dim_product
WHERE NOT (coalesce("ProductKey" IS NULL, false) OR coalesce("ProductName" IS NULL, false) OR coalesce(length("ProductAltKey") > 25, false) OR coalesce(length("ProductName") > 50, false) OR coalesce(length("Category") > 50, false) OR coalesce("ProductKey" NOT BETWEEN -2147483648 AND 2147483647, false))
