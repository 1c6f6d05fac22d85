"""Ordered scans per key that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task. The scans here split each key's sequence into ordered buckets instead:
the scan runs inside ``(key, bucket)`` partitions, a tiny per-bucket summary
(one row per key and bucket) is scanned per key, and its carry is joined back.
The bucket must be non-decreasing along the sort order (an hour of the event
time, a block of offsets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column, name: str = "prev"
) -> DataFrame:
    """Add ``name``: ``value`` of the row just before each row in its key's order
    (NULL for the key's first row). ``value`` must not be NULL."""
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumns({"_lag": F.lag(value).over(inner), "_pos": F.row_number().over(inner)})
    last = b.groupBy(*keys, "_bucket").agg(F.max(F.struct(*order, F.col(value).alias("_v"))).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag(F.col("_last._v")).over(per_key).alias("_carry"))
    return (
        b.join(carry, [*keys, "_bucket"], "left")
        .withColumn(name, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag")))
        .drop("_bucket", "_lag", "_pos", "_carry")
    )


def prefix_max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column, name: str = "max_before"
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the rows of the same key that come
    strictly earlier by ``order`` (NULL for the first row). ``order`` must be
    unique within a key."""
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max(value).over(inner))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    return (
        b.join(carry, [*keys, "_bucket"], "left")
        .withColumn(name, F.greatest("_in", "_carry"))
        .drop("_bucket", "_in", "_carry")
    )


def nearest_values(
    df: DataFrame, keys: Sequence[str], order: str, values: dict[str, Column], bucket: Column, later: bool = False
) -> DataFrame:
    """Add, for each name in ``values``, its nearest non-NULL value on an earlier row of the
    same key by ``order`` (on a later row with ``later``). Rows that tie count as earlier in any order."""
    b = df.withColumns({"_bucket": bucket, **{f"_own_{n}": v for n, v in values.items()}})
    direction = F.desc if later else F.asc
    inner = Window.partitionBy(*keys, "_bucket").orderBy(direction(order)).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumns({f"_in_{n}": F.last(f"_own_{n}", ignorenulls=True).over(inner) for n in values})
    end = F.min if later else F.max
    ends = [end(F.when(F.col(f"_own_{n}").isNotNull(), F.struct(order, f"_own_{n}")))[f"_own_{n}"].alias(f"_end_{n}") for n in values]
    across = Window.partitionBy(*keys).orderBy(direction("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = b.groupBy(*keys, "_bucket").agg(*ends)
    carry = carry.select(*keys, "_bucket", *[F.last(f"_end_{n}", ignorenulls=True).over(across).alias(f"_carry_{n}") for n in values])
    joined = b.join(carry, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, *[F.coalesce(f"_in_{n}", f"_carry_{n}").alias(n) for n in values])


def running_totals(df: DataFrame, order: str, values: Sequence[str], bucket: Column) -> DataFrame:
    """Replace ``values`` by their totals over all rows up to each row by ``order``, which must be unique."""
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(order)
    earlier = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = b.groupBy("_bucket").agg(*[F.sum(v).alias(v) for v in values])
    carry = carry.select("_bucket", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_carry_{v}") for v in values])
    totals = {v: F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values}
    summed = b.withColumns(totals).join(carry, "_bucket")
    return summed.withColumns({v: F.col(v) + F.col(f"_carry_{v}") for v in values}).select(*df.columns)
