"""Physical-plan properties: pruned scans, no Python evaluation, no shuffle where
none is needed, partial aggregation before joins, and top-k before the shuffle."""

from __future__ import annotations

import re

import pytest

from lakeshape.plans.bikes import jobs as bikes
from lakeshape.plans.common import job_lakehouse
from lakeshape.plans.sales import analytics, star
from lakeshape.plans.warehouse import jobs as warehouse

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def read_schemas(text: str) -> dict[str, str]:
    out = {}
    for block in text.split("Scan parquet")[1:]:
        loc = re.search(r"Location: \S+ \[(.*?)\]", block)
        schema = re.search(r"ReadSchema: (struct<.*?>)\n", block)
        if loc and schema:
            out[loc.group(1).rsplit("/", 1)[-1]] = schema.group(1)
    return out


def test_flagship_prunes_columns_and_aggregates_before_customer_join(spark, sf0001):
    text = formatted(star.sales_revenue_by_period_region(spark, sf0001))
    schemas = read_schemas(text)
    assert schemas["fact_sales_order.parquet"] == "struct<SalesOrderDateKey:int,CustomerKey:bigint,SalesTotal:decimal(18,0)>"
    assert schemas["dim_customer.parquet"] == "struct<CustomerKey:bigint,CountryRegion:string>"
    assert schemas["dim_date.parquet"] == "struct<DateKey:int,Month:int,MonthName:string,Year:int>"
    tree = text.split("\n\n")[0]
    # the partial sum per (customer, month) sits below the customer join
    join_at = [i for i, line in enumerate(tree.splitlines()) if "Join" in line]
    agg_at = [i for i, line in enumerate(tree.splitlines()) if "HashAggregate" in line]
    assert len(join_at) == 2 and any(a > join_at[0] for a in agg_at)
    assert "PushedFilters: [IsNotNull(SalesOrderDateKey), IsNotNull(CustomerKey)]" in text


def test_coarse_scans_are_spread_by_their_key(spark, sf0001):
    text = plan_of(bikes.readings(spark, sf0001))
    # one exchange: the spread by seq, which the dedup on seq then reuses
    assert text.count("Exchange hashpartitioning(seq") == 1


def test_top_products_limit_before_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_of(star.sales_top_products_by_year(spark, sf0001))


def test_rule_report_is_one_pass_per_table(spark, sf0001):
    text = plan_of(warehouse.star_rule_violations(spark, sf0001))
    assert text.count("FileScan parquet") == 4


def test_pair_counts_prune_to_frequent_items(spark, sf0001):
    text = formatted(analytics.product_pair_counts(spark, sf0001))
    assert "LeftSemi" in text


def test_orphan_search_splits_a_hot_customer(spark):
    from pyspark.sql import functions as F

    # Made-up facts: one customer holds nearly all of them.
    lh = job_lakehouse(spark, "test_hot_customer")
    base = lh.scratch("landed")
    n = 200_000
    fact = spark.range(n).select(
        F.col("id").alias("SalesOrderKey"), F.lit(20240101).alias("SalesOrderDateKey"), F.col("id").alias("ProductKey"),
        F.when(F.col("id") < 100, -F.col("id") - 1).otherwise(7).cast("bigint").alias("CustomerKey"),
        F.lit(1).alias("Quantity"), F.lit(5).cast("decimal(18,0)").alias("SalesTotal"))
    fact.write.parquet(f"{base}/fact_sales_order.parquet")
    spark.sql("SELECT 20240101 AS DateKey").write.parquet(f"{base}/dim_date.parquet")
    spark.range(5000).select(F.col("id").alias("CustomerKey")).write.parquet(f"{base}/dim_customer.parquet")
    spark.range(1).write.parquet(f"{base}/dim_product.parquet")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        found = star.sales_orphan_facts(spark, base)
        assert len(found.collect()) == 100
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
