-- Per fact year: all revenue, orphan revenue, and star-joined revenue.
WITH y AS (SELECT DISTINCT CAST(SalesOrderDateKey // 10000 AS INTEGER) AS year FROM fact_sales_order),
fr AS (SELECT CAST(SalesOrderDateKey // 10000 AS INTEGER) AS year, SUM(SalesTotal) AS v FROM fact_sales_order GROUP BY 1),
orr AS (
  SELECT CAST(SalesOrderDateKey // 10000 AS INTEGER) AS year, SUM(SalesTotal) AS v FROM fact_sales_order f
  WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.DateKey = f.SalesOrderDateKey)
     OR NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.CustomerKey = f.CustomerKey)
  GROUP BY 1),
jr AS (
  SELECT CAST(f.SalesOrderDateKey // 10000 AS INTEGER) AS year, SUM(f.SalesTotal) AS v
  FROM fact_sales_order f JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
  JOIN dim_customer c ON f.CustomerKey = c.CustomerKey GROUP BY 1)
SELECT y.year,
       CAST(COALESCE(fr.v, 0) AS DECIMAL(28,0)) AS fact_revenue,
       CAST(COALESCE(orr.v, 0) AS DECIMAL(28,0)) AS orphan_revenue,
       CAST(COALESCE(jr.v, 0) AS DECIMAL(28,0)) AS joined_revenue
FROM y LEFT JOIN fr USING (year) LEFT JOIN orr USING (year) LEFT JOIN jr USING (year)
