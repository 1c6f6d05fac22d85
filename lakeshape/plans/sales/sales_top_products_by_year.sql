-- Ten products with the highest revenue per year, ties broken by the smaller key.
WITH p AS (
  SELECT d.Year, f.ProductKey, CAST(SUM(f.SalesTotal) AS DECIMAL(28,0)) AS SalesRevenue
  FROM fact_sales_order f JOIN dim_date d ON f.SalesOrderDateKey = d.DateKey
  GROUP BY d.Year, f.ProductKey HAVING SUM(f.SalesTotal) IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Year ORDER BY SalesRevenue DESC, ProductKey) AS rank FROM p)
SELECT Year, CAST(rank AS INTEGER) AS rank, ProductKey, SalesRevenue FROM r WHERE rank <= 10
