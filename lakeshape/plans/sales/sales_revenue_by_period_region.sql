-- Revenue per calendar year, month and customer country region over the star join.
SELECT d.Year, d.Month, d.MonthName, c.CountryRegion AS SalesRegion,
       CAST(SUM(f.SalesTotal) AS DECIMAL(28,0)) AS SalesRevenue
FROM fact_sales_order f
JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY d.Year, d.Month, d.MonthName, c.CountryRegion
