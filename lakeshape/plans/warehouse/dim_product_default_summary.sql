-- dim_product summarized by the model's default rules.
SELECT "ProductAltKey", "ProductName", "Category", CAST(SUM("ProductKey") AS BIGINT) AS "ProductKey", CAST(SUM("ListPrice") AS BIGINT) AS "ListPrice"
FROM dim_product
GROUP BY "ProductAltKey", "ProductName", "Category"
