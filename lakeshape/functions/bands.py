"""Range banding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_ranges(c: Column | str, bands: list[tuple[int, int, str]]) -> Column:
    """Label of the first ``(low, high, label)`` band holding the value, both ends
    inclusive; values in no band, and NULL, give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for low, high, label in bands:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
