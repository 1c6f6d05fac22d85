WITH sales AS (
  SELECT CustomerKey, date_trunc('month', try_strptime(CAST(SalesOrderDateKey AS VARCHAR), '%Y%m%d'))::DATE AS month
  FROM fact_sales_order
), firsts AS (SELECT CustomerKey, min(month) AS cohort_month FROM sales WHERE month IS NOT NULL GROUP BY CustomerKey)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later, count(DISTINCT s.CustomerKey) AS customers,
  count(DISTINCT s.CustomerKey) / (SELECT count(*) FROM firsts o WHERE o.cohort_month = f.cohort_month) AS retained
FROM sales s JOIN firsts f ON s.CustomerKey = f.CustomerKey WHERE month IS NOT NULL
GROUP BY cohort_month, month
