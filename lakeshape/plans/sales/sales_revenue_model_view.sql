-- The flagship view with 64-bit year and month and revenue as a double.
SELECT CAST(d.Year AS BIGINT) AS Year, CAST(d.Month AS BIGINT) AS Month, d.MonthName,
       c.CountryRegion AS SalesRegion, CAST(SUM(f.SalesTotal) AS DOUBLE) AS SalesRevenue
FROM fact_sales_order f
JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY d.Year, d.Month, d.MonthName, c.CountryRegion
