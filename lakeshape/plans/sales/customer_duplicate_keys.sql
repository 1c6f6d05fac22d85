-- Customer keys on two or more rows, with the number of distinct rows among them.
SELECT CustomerKey, COUNT(*) AS row_count,
       COUNT(DISTINCT (CustomerKey, CustomerAltKey, Title, FirstName, LastName, AddressLine1, City,
                       StateProvince, CountryRegion, PostalCode)) AS distinct_rows
FROM dim_customer GROUP BY CustomerKey HAVING COUNT(*) >= 2
