-- Rows breaking each declared rule of the star tables.
SELECT 'dim_customer' AS table_name, 'CustomerKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "CustomerKey" IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'FirstName' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "FirstName" IS NULL) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'CustomerAltKey' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("CustomerAltKey") > 50) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'Title' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("Title") > 5) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'FirstName' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("FirstName") > 50) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'LastName' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("LastName") > 50) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'AddressLine1' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("AddressLine1") > 200) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'City' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("City") > 50) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'StateProvince' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("StateProvince") > 50) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'CountryRegion' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("CountryRegion") > 50) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'PostalCode' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("PostalCode") > 20) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'CustomerKey' AS column_name, 'int_range' AS rule, COUNT(*) FILTER (WHERE "CustomerKey" NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM dim_customer
UNION ALL
SELECT 'dim_date' AS table_name, 'DateKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "DateKey" IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'DateAltKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "DateAltKey" IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'DayOfWeek' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "DayOfWeek" IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'DayOfMonth' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "DayOfMonth" IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'Month' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "Month" IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'Year' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "Year" IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'WeekDayName' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("WeekDayName") > 10) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'MonthName' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("MonthName") > 12) AS violations FROM dim_date
UNION ALL
SELECT 'dim_product' AS table_name, 'ProductKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "ProductKey" IS NULL) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'ProductName' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "ProductName" IS NULL) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'ProductAltKey' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("ProductAltKey") > 25) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'ProductName' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("ProductName") > 50) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'Category' AS column_name, 'max_length' AS rule, COUNT(*) FILTER (WHERE length("Category") > 50) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product' AS table_name, 'ProductKey' AS column_name, 'int_range' AS rule, COUNT(*) FILTER (WHERE "ProductKey" NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM dim_product
UNION ALL
SELECT 'fact_sales_order' AS table_name, 'SalesOrderKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "SalesOrderKey" IS NULL) AS violations FROM fact_sales_order
UNION ALL
SELECT 'fact_sales_order' AS table_name, 'SalesOrderDateKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "SalesOrderDateKey" IS NULL) AS violations FROM fact_sales_order
UNION ALL
SELECT 'fact_sales_order' AS table_name, 'ProductKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "ProductKey" IS NULL) AS violations FROM fact_sales_order
UNION ALL
SELECT 'fact_sales_order' AS table_name, 'CustomerKey' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "CustomerKey" IS NULL) AS violations FROM fact_sales_order
UNION ALL
SELECT 'fact_sales_order' AS table_name, 'SalesOrderKey' AS column_name, 'int_range' AS rule, COUNT(*) FILTER (WHERE "SalesOrderKey" NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM fact_sales_order
UNION ALL
SELECT 'fact_sales_order' AS table_name, 'ProductKey' AS column_name, 'int_range' AS rule, COUNT(*) FILTER (WHERE "ProductKey" NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM fact_sales_order
UNION ALL
SELECT 'fact_sales_order' AS table_name, 'CustomerKey' AS column_name, 'int_range' AS rule, COUNT(*) FILTER (WHERE "CustomerKey" NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM fact_sales_order
