"""Joining numbers to the ranges that hold them.

Numbers are dealt into blocks. A range covers some blocks whole and at most two in part. Whole blocks are named by as few
larger blocks as possible, so that a range of any length is a few hundred rows at most, and only the blocks that hold numbers look
them up. Numbers then meet only what their own block knows, never all ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256
GROUP = 64  # blocks in a block of the next level
LEVELS = 8  # the largest blocks hold 2 ** 50 numbers


def _whole_blocks(first: Column, after: Column) -> Column:
    """Level and number of the blocks that make up the blocks from ``first`` up to ``after``."""
    parts = []
    for level in range(LEVELS):
        size, larger = GROUP**level, GROUP ** (level + 1)
        start, end = F.ceil(first / size).cast("long"), F.floor(after / size).cast("long")
        inner, outer = F.ceil(first / larger).cast("long") * GROUP, F.floor(after / larger).cast("long") * GROUP
        if level == LEVELS - 1:
            inner = outer = end
        covered = inner < outer

        def blocks(a: Column, b: Column, level: int = level) -> Column:
            numbers = F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
            return F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("number")))

        parts += [blocks(start, F.when(covered, inner).otherwise(end)), F.when(covered, blocks(outer, end)).otherwise(blocks(end, end))]
    return F.concat(*parts)


def least_covering(numbers: DataFrame, number: str, ranges: DataFrame, value: str, name: str) -> DataFrame:
    """``numbers`` with ``name``: the least ``value`` of the ``ranges`` (``first``, ``last``, both included) that
    hold ``number``, else NULL. Both must not be negative; ranges that end before they begin hold nothing."""
    ranges = ranges.filter("first <= last").groupBy("first", "last").agg(F.min(value).alias("value"))
    start, after = F.ceil(F.col("first") / BLOCK).cast("long"), F.floor((F.col("last") + 1) / BLOCK).cast("long")
    ranges = ranges.select("*", start.alias("start"), after.alias("after"))

    # blocks that a range covers whole, for those with numbers in them
    whole = ranges.filter("start < after").select("value", F.explode(_whole_blocks(F.col("start"), F.col("after"))).alias("b"))
    whole = whole.groupBy("b.level", "b.number").agg(F.min("value").alias("value"))
    own = F.floor(F.col(number) / BLOCK).cast("long")
    used = numbers.select(own.alias("block")).distinct()
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.floor(F.col("block") / GROUP**i).cast("long").alias("number")) for i in range(LEVELS)])
    found = used.select("block", F.explode(levels).alias("b")).select("block", "b.*").join(whole, ["level", "number"])
    found = found.groupBy("block").agg(F.min("value").alias("whole"))

    # blocks that a range covers in part: its ends
    ends = F.array_distinct(F.array(F.floor(F.col("first") / BLOCK).cast("long"), F.floor(F.col("last") / BLOCK).cast("long")))
    pieces = ranges.select("first", "last", "value", "start", "after", F.explode(ends).alias("block"))
    pieces = pieces.filter(~((F.col("block") >= F.col("start")) & (F.col("block") < F.col("after"))))
    cut = [F.greatest("first", F.col("block") * BLOCK).alias("low"), F.least("last", F.col("block") * BLOCK + BLOCK - 1).alias("high")]
    # no more pieces than a block has pairs of numbers
    pieces = pieces.groupBy("block", *cut).agg(F.min("value").alias("value")).groupBy("block").agg(F.collect_list(F.struct("low", "high", "value")).alias("pieces"))

    known = found.join(pieces, "block", "full")
    # the block is worked out from the number on either side of the shuffle, never sent along
    joined = numbers.join(known.withColumnRenamed("block", "_block"), own == F.col("_block"), "left")
    held = F.filter("pieces", lambda p: F.col(number).between(p["low"], p["high"]))
    part = F.array_min(F.transform(held, lambda p: p["value"]))
    return joined.select(*numbers.columns, F.least("whole", part).alias(name))
