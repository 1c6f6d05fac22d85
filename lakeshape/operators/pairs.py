"""Co-occurrence counts of item pairs within baskets, exact, with minimum support.

Only items present in at least ``min_support`` baskets can be part of a pair
that reaches the support (Apriori), so baskets are reduced to those items first.
Pairs are then produced per basket by a self-join, but a basket with more than
``block_size`` items is split into hash blocks and joined cell by cell (block i
with block j), so the quadratic work of a very large basket is spread over many
tasks instead of landing in one. Each unordered pair is produced once per basket
that holds it, and the counts are summed with a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(
    baskets: DataFrame, basket: str, item: str, min_support: int, block_size: int = 256
) -> DataFrame:
    """``(item_a, item_b, baskets)`` with ``item_a < item_b`` for every pair found
    together in at least ``min_support`` distinct baskets."""
    items = baskets.select(basket, item).filter(F.col(item).isNotNull()).distinct()
    frequent = items.groupBy(item).agg(F.count(F.lit(1)).alias("_support")).filter(F.col("_support") >= min_support)
    items = items.join(frequent.select(item), item, "left_semi")
    sizes = items.groupBy(basket).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size)))
    staged = (
        items.join(sizes, basket)
        .withColumn("_blocks", blocks)
        .withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select(
            basket,
            item,
            "_blk",
            F.least("_blk", "_other").alias("_lo"),
            F.greatest("_blk", "_other").alias("_hi"),
        )
    )
    left = staged.select(basket, "_lo", "_hi", F.col(item).alias("item_a"), F.col("_blk").alias("_ba"))
    right = staged.select(basket, "_lo", "_hi", F.col(item).alias("item_b"), F.col("_blk").alias("_bb"))
    pairs = left.join(right, [basket, "_lo", "_hi"]).filter(
        (F.col("item_a") < F.col("item_b")) & ((F.col("_lo") == F.col("_hi")) | (F.col("_ba") != F.col("_bb")))
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
