"""Sinks and helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeshape.sources.lakehouse import Lakehouse

BATCH_COLUMN = "batch_id"


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None = None) -> DataStreamWriter:
    """``availableNow`` processes what has arrived and stops (catch-up runs and
    tests); otherwise a processing-time trigger runs continuously."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to stop and raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        exc = q.exception()
        if exc is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {exc}")


def write_batch(rows: DataFrame, lh: Lakehouse, table: str, batch_id: int) -> None:
    """Make ``rows`` the partition ``batch_id`` of ``table``. A batch that runs again after a
    failure replaces what its earlier attempt left, so it adds nothing twice."""
    writer = rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(lh.path(table))
    session = rows.sparkSession
    session.sql(f"ALTER TABLE {lh.name(table)} ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = {batch_id})")
    session.catalog.refreshTable(lh.name(table))


class MergedTable:
    """A keyed result that micro-batches add to, however late their rows are.

    Each micro-batch writes what it alone gives (partial sums, its latest row per key) to
    table ``<name>_parts``. The view ``<name>`` merges the parts into one row per key, so
    SQL and DataFrame readers always see the current result, and no state has to be
    held back or dropped in between.

    ``merge`` is the select list and ``keys`` the grouping columns of that view. Merged
    rows have the columns of partial rows, so :meth:`compact` can write them back as one part.
    """

    def __init__(self, lh: Lakehouse, name: str, columns: str, keys: Sequence[str], merge: str) -> None:
        self.lh, self.name, self.keys, self.merge = lh, name, keys, merge
        self.parts = f"{name}_parts"
        lh.create_if_absent(self.parts, f"{columns}, {BATCH_COLUMN} bigint", partitioned_by=BATCH_COLUMN)
        if not lh.exists(name):
            self._show(-1)

    def _show(self, compacted: int) -> None:
        """Let the view read the compacted part up to batch ``compacted``, and all batches after it."""
        self.lh.spark.sql(
            f"CREATE OR REPLACE VIEW {self.lh.name(self.name)} AS SELECT {self.merge} FROM {self.lh.name(self.parts)} "
            f"WHERE {BATCH_COLUMN} = {-1 - compacted} AND {compacted} >= 0 OR {BATCH_COLUMN} > {compacted} "
            f"GROUP BY {', '.join(self.keys)}"
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.lh, self.parts, batch_id)

    def read(self) -> DataFrame:
        self.lh.spark.catalog.refreshTable(self.lh.name(self.parts))
        return self.lh.read(self.name)

    def compact(self) -> None:
        """Merge all batches so far into one part, so that reads stay short however long the
        stream runs. Earlier parts are read no more and can be dropped on a schedule."""
        last = self.lh.read(self.parts).agg(F.max(BATCH_COLUMN)).first()[0]
        if last is not None and last >= 0:
            write_batch(self.read(), self.lh, self.parts, -1 - last)
            self._show(last)
