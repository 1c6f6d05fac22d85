"""The published sales warehouse, as later sessions find it."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from lakeshape.plans.sales.star import revenue_by_customer_attrs
from lakeshape.plans.warehouse import jobs as warehouse
from lakeshape.plans.warehouse.publish import sales_warehouse_publish
from tests.replay import bag

VIEW = "dbo.SalesRevenueByPeriodAndRegion"


class Published:
    """The published tables with the columns of the landed ones."""

    def __init__(self, session):
        self.fact, self.customer, self.date = (session.table(f"dbo.{name}") for name in ("FactSalesOrder", "DimCustomer", "DimDate"))

    def calendar(self, *columns):
        return self.date.select("DateKey", *columns)


def listed(spark, base):
    return {r.object_name: (r.object_type, r.rows) for r in sales_warehouse_publish(spark, base).collect()}


def test_later_sessions_read_all_five_objects(spark, odd):
    found = listed(spark, odd)
    assert listed(spark, odd) == found  # not double
    assert sorted(kind for kind, _ in found.values()) == ["table"] * 4 + ["view"]
    later = spark.newSession()
    assert all(later.table(f"dbo.{name}").count() == rows for name, (_, rows) in found.items())
    for name, job in (("DimCustomer", warehouse.dim_customer_conform), ("DimDate", warehouse.dim_date_conform), ("FactSalesOrder", warehouse.fact_sales_conform)):
        assert bag(map(tuple, later.table(f"dbo.{name}").collect())) == bag(map(tuple, job(spark, odd).collect()))
    want = revenue_by_customer_attrs(Published(later), ["Year", "Month", "MonthName"], {"SalesRegion": "CountryRegion"})
    assert bag(map(tuple, later.table(VIEW).collect())) == bag(map(tuple, want.collect()))
    assert later.table("dbo.DimCustomer_quarantine").count() > 0


def test_the_view_shows_rows_added_later(spark, odd):
    listed(spark, odd)
    before = spark.sql(f"SELECT coalesce(sum(SalesRevenue), 0) FROM {VIEW}").first()[0]
    # a made-up sale to a made-up customer on a made-up day
    spark.sql("INSERT INTO dbo.DimDate (DateKey, Year, Month, MonthName) VALUES (20990101, 2099, 1, 'January')")
    spark.sql("INSERT INTO dbo.DimCustomer (CustomerKey, FirstName, CountryRegion) VALUES (987654, 'Test', 'Nowhere')")
    spark.sql("INSERT INTO dbo.FactSalesOrder (SalesOrderDateKey, CustomerKey, SalesTotal) VALUES (20990101, 987654, 500)")
    assert spark.sql(f"SELECT sum(SalesRevenue) FROM {VIEW}").first()[0] == before + 500


def test_a_failed_run_leaves_the_published_tables(spark, odd, sf0001, monkeypatch):
    found = listed(spark, odd)
    write = DataFrameWriter.parquet

    def fails_at_the_facts(self, path, *args, **kwargs):
        if "FactSalesOrder" in path:
            raise OSError("disk full")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", fails_at_the_facts)
    with pytest.raises(OSError, match="disk full"):
        sales_warehouse_publish(spark, sf0001)
    monkeypatch.undo()
    assert {name: spark.newSession().table(f"dbo.{name}").count() for name in found} == {name: rows for name, (_, rows) in found.items()}
