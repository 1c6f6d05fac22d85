"""The sales warehouse as lasting tables and a stored view.

The star tables hold the rows that meet the warehouse's rules, in the declared types; rows that break one are in
``<table>_quarantine``. All new rows are written before any table is pointed at them, so a run that fails leaves the
published tables as they were. The revenue view is stored in the catalog and reads the published tables, whatever is
in them when it is asked. Sessions that share the catalog find all five objects by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.rules import split_conforming
from lakeshape.plans.sales.star import FLAGSHIP_VIEW, REVENUE
from lakeshape.plans.warehouse.definitions import TABLES, WAREHOUSE_NAMES
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.sources.tables import read_table

SCHEMA = "dbo"

# Sales are summed per customer and month first, so that a customer with very many lines joins as a few rows.
REVENUE_VIEW = """
CREATE OR REPLACE VIEW {schema}.{view} AS
SELECT s.Year, s.Month, s.MonthName, c.CountryRegion AS SalesRegion, CAST(sum(s.total) AS {revenue}) AS SalesRevenue
FROM (
  SELECT f.CustomerKey, d.Year, d.Month, d.MonthName, sum(f.SalesTotal) AS total
  FROM {schema}.FactSalesOrder f JOIN {schema}.DimDate d ON f.SalesOrderDateKey = d.DateKey
  GROUP BY f.CustomerKey, d.Year, d.Month, d.MonthName
) s JOIN {schema}.DimCustomer c ON s.CustomerKey = c.CustomerKey
GROUP BY s.Year, s.Month, s.MonthName, c.CountryRegion
"""


def warehouse(spark: SparkSession) -> Lakehouse:
    """Schema ``dbo``, in the session's warehouse folder unless the catalog has it elsewhere."""
    if spark.catalog.databaseExists(SCHEMA):
        return Lakehouse(spark, spark.catalog.getDatabase(SCHEMA).locationUri, SCHEMA)
    return Lakehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{SCHEMA}.db", SCHEMA)


def publish(spark: SparkSession, base: str, lh: Lakehouse) -> None:
    """Publish the star tables landed under ``base``, their quarantines and the revenue view. Each run replaces the rows of the one before."""
    tables = {}
    for source, name in WAREHOUSE_NAMES.items():
        tables[name], tables[f"{name}_quarantine"] = split_conforming(read_table(spark, base, source), TABLES[source])
    lh.replace_all(tables)
    spark.sql(REVENUE_VIEW.format(schema=f"`{lh.schema}`", view=FLAGSHIP_VIEW, revenue=REVENUE))


def sales_warehouse_publish(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Publish the sales warehouse, and list its tables and view with the rows that can be read from each."""
    lh = lakehouse or warehouse(spark)
    publish(spark, base, lh)
    objects = [*((name, "table") for name in WAREHOUSE_NAMES.values()), (FLAGSHIP_VIEW, "view")]
    counts = [lh.read(name).agg(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), F.count("*").alias("rows")) for name, kind in objects]
    return reduce(DataFrame.unionByName, counts)
