-- Revenue per year and day of the week.
SELECT d.Year, d.DayOfWeek, d.WeekDayName, CAST(SUM(f.SalesTotal) AS DECIMAL(28,0)) AS SalesRevenue
FROM fact_sales_order f JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
GROUP BY d.Year, d.DayOfWeek, d.WeekDayName
