"""Mergeable approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(c: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values: a DataSketches HLL sketch per
    group, merged across tasks. Small groups stay in the sketch's exact list and
    set modes; large ones have a relative standard error of about 0.8% at
    ``lg_k`` = 14 (16 KB per group at most)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
