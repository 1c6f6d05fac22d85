"""Words of a text, as the model operators count them."""

from __future__ import annotations

import ctypes
import gc
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20), "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(found: list[bytes], size: int) -> Iterator[tuple[int, int]]:
    """First and last of the texts to handle together: about ``size`` bytes, or one longer text."""
    steps = np.cumsum([len(text) for text in found]) // size
    edges = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(found)]
    return ((start, end) for start, end in pairwise(edges) if end > start)


def words(text: bytes) -> list[bytes]:
    """Runs of anything but space, tab and line breaks, with A-Z in lower case."""
    return text.lower().split()


class Numbered:
    """Numbers distinct words from 0 as they come."""

    def __init__(self):
        self.ids: dict[bytes, int] = defaultdict(count().__next__)

    def __call__(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.__getitem__, found), np.int64, len(found))


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for rows with texts. Batches are bounded by bytes, so that long texts need no more
    memory than short ones, and a worker that is done gives back what its batches took."""
    bound_batches(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return rows.mapInArrow(run, schema)


def bound_batches(spark: SparkSession) -> None:
    """Send Python workers a few megabytes at a time, unless the session has settings of its own."""
    for name, value in BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def release_memory() -> None:
    """Give back to the system what this process no longer uses. Freed memory otherwise stays with a driver or worker
    that has held much at once, and is missing in the jobs that follow."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # in GNU's C library
        trim(0)
