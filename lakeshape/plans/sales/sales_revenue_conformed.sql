-- Flagship revenue over conformed dimensions (one row per key, trimmed region).
WITH d AS (SELECT DateKey, MAX(Year) AS Year, MAX(Month) AS Month, MAX(MonthName) AS MonthName FROM dim_date GROUP BY DateKey),
c AS (SELECT CustomerKey, MIN(trim(CountryRegion, ' ')) AS SalesRegion FROM dim_customer GROUP BY CustomerKey)
SELECT d.Year, d.Month, d.MonthName, c.SalesRegion, CAST(SUM(f.SalesTotal) AS DECIMAL(28,0)) AS SalesRevenue
FROM fact_sales_order f JOIN d ON f.SalesOrderDateKey = d.DateKey JOIN c ON f.CustomerKey = c.CustomerKey
GROUP BY d.Year, d.Month, d.MonthName, c.SalesRegion
