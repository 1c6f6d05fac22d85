-- Monthly revenue per region and its running total over the region's months.
WITH m AS (
  SELECT c.CountryRegion AS SalesRegion, d.Year, d.Month, CAST(SUM(f.SalesTotal) AS DECIMAL(28,0)) AS SalesRevenue
  FROM fact_sales_order f
  JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
  JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
  GROUP BY c.CountryRegion, d.Year, d.Month)
SELECT SalesRegion, Year, Month, SalesRevenue,
       CAST(SUM(COALESCE(SalesRevenue, 0)) OVER (PARTITION BY SalesRegion ORDER BY Year, Month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS cumulative_revenue
FROM m
