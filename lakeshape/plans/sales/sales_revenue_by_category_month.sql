-- Monthly revenue and units per product category.
SELECT d.Year, d.Month, p.Category, CAST(SUM(f.SalesTotal) AS DECIMAL(28,0)) AS SalesRevenue,
       CAST(SUM(f.Quantity) AS BIGINT) AS Units
FROM fact_sales_order f
JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY d.Year, d.Month, p.Category
