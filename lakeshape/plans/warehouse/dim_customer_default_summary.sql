-- dim_customer summarized by the model's default rules.
SELECT "CustomerAltKey", "Title", "FirstName", "LastName", "AddressLine1", "City", "StateProvince", "CountryRegion", "PostalCode", CAST(SUM("CustomerKey") AS BIGINT) AS "CustomerKey"
FROM dim_customer
GROUP BY "CustomerAltKey", "Title", "FirstName", "LastName", "AddressLine1", "City", "StateProvince", "CountryRegion", "PostalCode"
