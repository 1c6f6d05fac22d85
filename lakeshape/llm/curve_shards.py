"""Shards cut from one Hilbert curve through several metadata columns.

Rows that lie close together in every column come to lie in the same shard, so
the smallest and largest values a Parquet file records let a reader skip most
files for a filter on any of the columns, not just on the first sort key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshape.session import materialize, run_dir


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (points by dimensions,
    whole numbers below ``2 ** bits``)."""
    x = cells.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrors of the coarser cells
        high = np.int64(1) << level
        low = high - 1
        for d in range(dims):
            mirrored = (x[d] & high) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[d] ^= swap
    for d in range(1, dims):  # Gray code
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        high = np.int64(1) << level
        flips ^= np.where((x[-1] & high) != 0, high - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> level) & 1)
    return index


def _cuts(df: DataFrame, name: str, cells: int) -> np.ndarray:
    """Values at which column ``name`` is cut into up to ``cells`` cells: numbers by rows, strings by distinct values."""
    if not isinstance(df.schema[name].dataType, StringType):
        steps = [i / cells for i in range(1, cells)]
        found = df.select(F.percentile_approx(df[name].cast("double"), steps, 10_000)).first()[0]
        return np.unique(np.asarray(found if found is not None else [], dtype=float))
    values = df.select(df[name].alias("value")).filter("value is not null").distinct().repartitionByRange(cells, "value")
    found = values.groupBy(F.spark_partition_id().alias("cell")).agg(F.min("value").alias("value")).collect()
    return np.array(sorted(row.value for row in found)[1:], dtype=object)


def shard_by_curve(df: DataFrame, dims: list[str], shards: int, ties: list[str], bits: int = 6) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (the place in the shard, from 0).

    Each column of ``dims`` (numbers or strings, null and NaN first) is cut over all rows into up to
    ``2 ** bits`` cells of about as many rows (numbers) or distinct values (strings, compared whole). Rows are sorted by the curve through the cells, then by
    ``ties``, and the sorted run is cut into shards whose row counts differ by one at most.
    Rows equal in all of these may change places with each other; repeated rows are kept.
    An empty table gives an empty result. Columns of ``df`` named ``shard`` or ``slot`` are replaced.

    One shuffle moves the given columns; the only data on the driver are the cuts and
    one row count per sorted partition.
    """
    df = df.drop("shard", "slot")
    cuts = [_cuts(df, name, 2**bits - 1) for name in dims]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = np.zeros((len(columns[0]), len(columns)), np.int64)  # null and NaN stay in cell 0
        for d, (cut, column) in enumerate(zip(cuts, columns, strict=True)):
            known = column.notna().to_numpy()
            cells[known, d] = 1 + np.searchsorted(cut, column.to_numpy()[known], side="right")
        return pd.Series(hilbert_index(cells, bits))

    codes = [df[name] if isinstance(df.schema[name].dataType, StringType) else df[name].cast("double") for name in dims]
    rows = df.select(F.struct("*").alias("row"), place(*codes).alias("curve"))
    keys = ["curve", *[f"row.`{name}`" for name in ties]]
    run = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    run = materialize(run, run_dir(df.sparkSession, "curve_shards"))
    part = F.shiftright("at", 33)
    counts = dict(run.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for part_id in sorted(counts):
        starts.append((part_id, total))
        total += counts[part_id]
    offsets = df.sparkSession.createDataFrame(starts, "part long, start long")
    rank = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    ranked = run.withColumn("part", part).join(offsets, "part").withColumn("rank", rank)
    ranked = ranked.withColumn("shard", F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.select("row.*", "shard", (F.col("rank") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own folder ``shard=N`` of one file, sorted by ``slot``."""
    shards = sharded.agg(F.max("shard")).first()[0]
    parts = sharded.repartitionByRange((shards or 0) + 1, "shard").sortWithinPartitions("shard", "slot")
    parts.write.partitionBy("shard").parquet(path)
