"""Rule reports, conform jobs with quarantine, model views and default summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.rules import split_conforming, violation_counts
from lakeshape.operators.semantic import default_summary, model_projection, selected_views
from lakeshape.plans.common import job_lakehouse
from lakeshape.plans.warehouse.definitions import AGENT_SELECTION, MODEL, TABLES, WAREHOUSE_NAMES
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.sources.tables import read_table


def star_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each declared rule of the four star tables, one row per rule
    (zero counts included); one aggregate pass per table."""
    parts = [violation_counts(read_table(spark, base, t), t, cols) for t, cols in TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def conform(spark: SparkSession, base: str, table: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Rows of ``table`` that meet every rule, in the declared types.

    Rows breaking any rule are written, unchanged and with the names of the rules
    they break, to the quarantine table ``<table>_quarantine``.
    """
    lh = lakehouse or job_lakehouse(spark, f"{table}_conform")
    good, bad = split_conforming(read_table(spark, base, table), TABLES[table])
    lh.replace(bad, f"{table}_quarantine")
    return good


def dim_customer_conform(spark: SparkSession, base: str) -> DataFrame:
    """Conforming dim_customer rows in declared types; the rest go to dim_customer_quarantine."""
    return conform(spark, base, "dim_customer")


def dim_product_conform(spark: SparkSession, base: str) -> DataFrame:
    """Conforming dim_product rows in declared types; the rest go to dim_product_quarantine."""
    return conform(spark, base, "dim_product")


def dim_date_conform(spark: SparkSession, base: str) -> DataFrame:
    """Conforming dim_date rows in declared types; the rest go to dim_date_quarantine."""
    return conform(spark, base, "dim_date")


def fact_sales_conform(spark: SparkSession, base: str) -> DataFrame:
    """Conforming fact rows in declared types; the rest go to fact_sales_order_quarantine."""
    return conform(spark, base, "fact_sales_order")


def model_view(spark: SparkSession, base: str, table: str) -> DataFrame:
    return model_projection(read_table(spark, base, table), MODEL[table])


def fact_sales_model_view(spark: SparkSession, base: str) -> DataFrame:
    """fact_sales_order with every column as a 64-bit integer, as the reporting model exposes it."""
    return model_view(spark, base, "fact_sales_order")


def dim_customer_model_view(spark: SparkSession, base: str) -> DataFrame:
    """dim_customer with a 64-bit key and text unchanged, as the reporting model exposes it."""
    return model_view(spark, base, "dim_customer")


def dim_date_model_view(spark: SparkSession, base: str) -> DataFrame:
    """dim_date with 64-bit numbers and the date as a local date-time, as the reporting model exposes it."""
    return model_view(spark, base, "dim_date")


def dim_product_model_view(spark: SparkSession, base: str) -> DataFrame:
    """dim_product with 64-bit key and list price, as the reporting model exposes it."""
    return model_view(spark, base, "dim_product")


def summary(spark: SparkSession, base: str, table: str) -> DataFrame:
    return default_summary(read_table(spark, base, table), MODEL[table])


def fact_sales_default_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row summing every fact column (the model sums them all)."""
    return summary(spark, base, "fact_sales_order")


def dim_date_default_summary(spark: SparkSession, base: str) -> DataFrame:
    """dim_date grouped by its text and date columns, numbers summed."""
    return summary(spark, base, "dim_date")


def dim_customer_default_summary(spark: SparkSession, base: str) -> DataFrame:
    """dim_customer grouped by its text columns, the key summed."""
    return summary(spark, base, "dim_customer")


def dim_product_default_summary(spark: SparkSession, base: str) -> DataFrame:
    """dim_product grouped by its text columns, key and list price summed."""
    return summary(spark, base, "dim_product")


def agent_selected_views(spark: SparkSession, base: str, prefix: str = "agent_") -> DataFrame:
    """Register a view per table selected for the data agent, holding only the
    selected columns, and report each view's columns with their non-NULL counts
    (one aggregate pass per view)."""
    tables = {WAREHOUSE_NAMES[t]: read_table(spark, base, t) for t in WAREHOUSE_NAMES}
    views = selected_views(tables, AGENT_SELECTION, prefix)
    parts = []
    for name, view in views.items():
        counts = view.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in view.columns])
        types = dict(view.dtypes)
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("view_name"),
                                F.lit(i + 1).alias("position"),
                                F.lit(c).alias("column_name"),
                                F.lit(types[c]).alias("data_type"),
                                F.col("_rows").alias("rows"),
                                F.col(f"`{c}`").alias("non_null"),
                            )
                            for i, c in enumerate(view.columns)
                        ]
                    )
                )
            )
        )
    return reduce(DataFrame.unionByName, parts)
