"""Reporting-model projections: declared column types and default summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelColumn:
    """A column as the reporting model exposes it: Spark type and default summary
    (``sum`` or ``none``)."""

    name: str
    type: str
    summarize: str


def model_projection(df: DataFrame, columns: list[ModelColumn]) -> DataFrame:
    """Every column in its model type; a value that does not fit becomes NULL."""
    return df.select(*[F.col(c.name).try_cast(c.type).alias(c.name) for c in columns])


def default_summary(df: DataFrame, columns: list[ModelColumn], sum_type: str = "bigint") -> DataFrame:
    """Group by the ``none`` columns (NULL is a value of its own) and sum the
    ``sum`` columns as ``sum_type``; a sum that overflows becomes NULL."""
    keys = [c.name for c in columns if c.summarize == "none"]
    sums = [F.try_sum(F.col(c.name).try_cast(sum_type)).try_cast(sum_type).alias(c.name) for c in columns if c.summarize == "sum"]
    return df.groupBy(*keys).agg(*sums).select(*keys, *[c.name for c in columns if c.summarize == "sum"])


def selected_views(tables: dict[str, DataFrame], selection: dict[str, list[str]], prefix: str = "") -> dict[str, DataFrame]:
    """Register a temporary view per selected table holding only its selected
    columns; returns the views by name."""
    views = {}
    for table, cols in selection.items():
        view = tables[table].select(*cols)
        view.createOrReplaceTempView(prefix + table)
        views[prefix + table] = view
    return views
