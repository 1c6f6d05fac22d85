"""The warehouse's table definitions and reporting model, as data.

Column lists, declared types, NOT NULL flags and text lengths are those of the
warehouse DDL; model types and default summaries are those of the semantic model
(``int64`` -> bigint, ``dateTime`` -> timestamp_ntz).
"""

from lakeshape.operators.rules import ColumnDef as C
from lakeshape.operators.semantic import ModelColumn as M

# Warehouse DDL: (column, declared type, NOT NULL, max characters)
TABLES: dict[str, list[C]] = {
    "dim_customer": [
        C("CustomerKey", "int", True),
        C("CustomerAltKey", "string", False, 50),
        C("Title", "string", False, 5),
        C("FirstName", "string", True, 50),
        C("LastName", "string", False, 50),
        C("AddressLine1", "string", False, 200),
        C("City", "string", False, 50),
        C("StateProvince", "string", False, 50),
        C("CountryRegion", "string", False, 50),
        C("PostalCode", "string", False, 20),
    ],
    "dim_date": [
        C("DateKey", "int", True),
        C("DateAltKey", "date", True),
        C("DayOfWeek", "int", True),
        C("WeekDayName", "string", False, 10),
        C("DayOfMonth", "int", True),
        C("Month", "int", True),
        C("MonthName", "string", False, 12),
        C("Year", "int", True),
    ],
    "dim_product": [
        C("ProductKey", "int", True),
        C("ProductAltKey", "string", False, 25),
        C("ProductName", "string", True, 50),
        C("Category", "string", False, 50),
        C("ListPrice", "decimal(18,0)"),
    ],
    "fact_sales_order": [
        C("SalesOrderKey", "int", True),
        C("SalesOrderDateKey", "int", True),
        C("ProductKey", "int", True),
        C("CustomerKey", "int", True),
        C("Quantity", "int"),
        C("SalesTotal", "decimal(18,0)"),
    ],
}

# Semantic model: (column, exposed type, default summary)
MODEL: dict[str, list[M]] = {
    "dim_customer": [
        M("CustomerKey", "bigint", "sum"),
        M("CustomerAltKey", "string", "none"),
        M("Title", "string", "none"),
        M("FirstName", "string", "none"),
        M("LastName", "string", "none"),
        M("AddressLine1", "string", "none"),
        M("City", "string", "none"),
        M("StateProvince", "string", "none"),
        M("CountryRegion", "string", "none"),
        M("PostalCode", "string", "none"),
    ],
    "dim_date": [
        M("DateKey", "bigint", "sum"),
        M("DateAltKey", "timestamp_ntz", "none"),
        M("DayOfWeek", "bigint", "sum"),
        M("WeekDayName", "string", "none"),
        M("DayOfMonth", "bigint", "sum"),
        M("Month", "bigint", "sum"),
        M("MonthName", "string", "none"),
        M("Year", "bigint", "sum"),
    ],
    "dim_product": [
        M("ProductKey", "bigint", "sum"),
        M("ProductAltKey", "string", "none"),
        M("ProductName", "string", "none"),
        M("Category", "string", "none"),
        M("ListPrice", "bigint", "sum"),
    ],
    "fact_sales_order": [
        M("SalesOrderKey", "bigint", "sum"),
        M("SalesOrderDateKey", "bigint", "sum"),
        M("ProductKey", "bigint", "sum"),
        M("CustomerKey", "bigint", "sum"),
        M("Quantity", "bigint", "sum"),
        M("SalesTotal", "bigint", "sum"),
    ],
}

# Tables and columns selected for the natural-language data agent (all of them).
AGENT_SELECTION: dict[str, list[str]] = {
    "DimProduct": ["ProductKey", "ProductAltKey", "ProductName", "Category", "ListPrice"],
    "DimCustomer": [
        "CustomerKey", "CustomerAltKey", "Title", "FirstName", "LastName",
        "AddressLine1", "City", "StateProvince", "CountryRegion", "PostalCode",
    ],
    "DimDate": ["DateKey", "DateAltKey", "DayOfWeek", "WeekDayName", "DayOfMonth", "Month", "MonthName", "Year"],
    "FactSalesOrder": ["SalesOrderKey", "SalesOrderDateKey", "ProductKey", "CustomerKey", "Quantity", "SalesTotal"],
}

# Warehouse table name of each landed table.
WAREHOUSE_NAMES = {
    "dim_product": "DimProduct",
    "dim_customer": "DimCustomer",
    "dim_date": "DimDate",
    "fact_sales_order": "FactSalesOrder",
}
