-- Rows of dim_customer meeting every rule, in the declared types.
SELECT CAST("CustomerKey" AS INTEGER) AS "CustomerKey", CAST("CustomerAltKey" AS VARCHAR) AS "CustomerAltKey", CAST("Title" AS VARCHAR) AS "Title", CAST("FirstName" AS VARCHAR) AS "FirstName", CAST("LastName" AS VARCHAR) AS "LastName", CAST("AddressLine1" AS VARCHAR) AS "AddressLine1", CAST("City" AS VARCHAR) AS "City", CAST("StateProvince" AS VARCHAR) AS "StateProvince", CAST("CountryRegion" AS VARCHAR) AS "CountryRegion", CAST("PostalCode" AS VARCHAR) AS "PostalCode"
FROM dim_customer
WHERE NOT (coalesce("CustomerKey" IS NULL, false) OR coalesce("FirstName" IS NULL, false) OR coalesce(length("CustomerAltKey") > 50, false) OR coalesce(length("Title") > 5, false) OR coalesce(length("FirstName") > 50, false) OR coalesce(length("LastName") > 50, false) OR coalesce(length("AddressLine1") > 200, false) OR coalesce(length("City") > 50, false) OR coalesce(length("StateProvince") > 50, false) OR coalesce(length("CountryRegion") > 50, false) OR coalesce(length("PostalCode") > 20, false) OR coalesce("CustomerKey" NOT BETWEEN -2147483648 AND 2147483647, false))
