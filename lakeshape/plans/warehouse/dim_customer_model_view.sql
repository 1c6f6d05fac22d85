-- dim_customer in the reporting model's types.
SELECT TRY_CAST("CustomerKey" AS BIGINT) AS "CustomerKey", TRY_CAST("CustomerAltKey" AS VARCHAR) AS "CustomerAltKey", TRY_CAST("Title" AS VARCHAR) AS "Title", TRY_CAST("FirstName" AS VARCHAR) AS "FirstName", TRY_CAST("LastName" AS VARCHAR) AS "LastName", TRY_CAST("AddressLine1" AS VARCHAR) AS "AddressLine1", TRY_CAST("City" AS VARCHAR) AS "City", TRY_CAST("StateProvince" AS VARCHAR) AS "StateProvince", TRY_CAST("CountryRegion" AS VARCHAR) AS "CountryRegion", TRY_CAST("PostalCode" AS VARCHAR) AS "PostalCode"
FROM dim_customer
