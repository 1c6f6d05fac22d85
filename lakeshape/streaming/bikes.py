"""The bike stream: one source fanned out to the raw readings table and to results
kept current beside it (windowed sums, the state of each dock).

A micro-batch is parsed once. Readings whose offset table ``bikes`` already has are
replays and go; the rest are appended to ``bikes``, and each result adds up what they
alone contribute. No watermark is involved: a reading counts in its window however late
it arrives. All that a batch writes stands under its batch id, so a batch that runs
again after a stop replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshape.operators.shaping import latest_per_key
from lakeshape.plans.bikes.jobs import (
    PARTITION_SPAN,
    neighbourhood_sums,
    parse_messages,
    valid_readings,
    window_sums,
)
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.streaming.sinks import BATCH_COLUMN, MergedTable, with_trigger, write_batch

RAW_TABLE = "bikes"
RAW_DDL = (
    "seq bigint, arrival_time timestamp, BikepointID string, Street string, Neighbourhood string, "
    "Latitude double, Longitude double, No_Bikes bigint, No_Empty_Docks bigint, batch_id bigint"
)
DOCK_STATE_COLUMNS = ["BikepointID", "seq", "arrival_time", "Street", "Neighbourhood", "No_Bikes", "No_Empty_Docks"]
WINDOW_COLUMNS = ["Street", "SUM_No_Bikes", "Window_End_Time"]


@dataclass
class StreamSettings:
    checkpoints: str  # folder in the shared storage for this job's checkpoints
    available_now: bool = True
    interval: str | None = None


@dataclass
class Result:
    """A table kept beside the raw readings: ``part`` gives what one batch of readings adds to it."""

    table: MergedTable
    part: Callable[[DataFrame], DataFrame]


def _street_sums(lh: Lakehouse, table: str, duration: str, start: str | None = None) -> Result:
    merged = MergedTable(
        lh,
        table,
        "Street string, SUM_No_Bikes double, Window_End_Time timestamp",
        ["Street", "Window_End_Time"],
        "Street, sum(SUM_No_Bikes) AS SUM_No_Bikes, Window_End_Time",
    )
    return Result(merged, lambda readings: window_sums(readings, "Street", duration, None, start))


def street_windows(lh: Lakehouse) -> Result:
    """Bikes per street in 5-second windows."""
    return _street_sums(lh, "bikes_by_street", "5 seconds")


def street_hours(lh: Lakehouse) -> Result:
    """Bikes per street in hours that start at a quarter past."""
    return _street_sums(lh, "bikes_by_street_hour", "1 hour", "15 minutes")


def sliding_minutes(windows: DataFrame) -> DataFrame:
    """Bikes per street in one-minute windows sliding by five seconds, added up from the
    5-second windows of :func:`street_windows` instead of from every reading twelve times."""
    start = F.col("Window_End_Time") - F.expr("INTERVAL 5 SECONDS")
    sums = windows.withColumn("start", start).groupBy("Street", F.window("start", "60 seconds", "5 seconds").alias("w"))
    return sums.agg(F.sum("SUM_No_Bikes").alias("SUM_No_Bikes")).select(
        "Street", F.col("w.end").alias("Window_End_Time"), "SUM_No_Bikes"
    )


def neighbourhood_windows(lh: Lakehouse) -> Result:
    """Bikes, empty docks and readings per neighbourhood in 5-second windows."""
    merged = MergedTable(
        lh,
        "bikes_by_neighbourhood",
        "Neighbourhood string, Window_End_Time timestamp, bikes bigint, empty_docks bigint, readings bigint",
        ["Neighbourhood", "Window_End_Time"],
        "Neighbourhood, Window_End_Time, sum(bikes) AS bikes, sum(empty_docks) AS empty_docks, sum(readings) AS readings",
    )
    return Result(merged, neighbourhood_sums)


def dock_state(lh: Lakehouse) -> Result:
    """Each dock's latest reading by (arrival_time, seq); a late reading never replaces a later one."""
    row = ", ".join(DOCK_STATE_COLUMNS[1:])
    merged = MergedTable(
        lh,
        "bike_docks",
        "BikepointID string, seq bigint, arrival_time timestamp, Street string, Neighbourhood string, "
        "No_Bikes bigint, No_Empty_Docks bigint",
        ["BikepointID"],
        "BikepointID, "
        + ", ".join(f"max_by(struct({row}), struct(arrival_time, seq)).{c} AS {c}" for c in DOCK_STATE_COLUMNS[1:]),
    )

    def latest(readings: DataFrame) -> DataFrame:
        docks = readings.filter(F.col("BikepointID").isNotNull()).select(*DOCK_STATE_COLUMNS)
        return latest_per_key(docks, ["BikepointID"], ["arrival_time", "seq"])

    return Result(merged, latest)


def _offsets_of(messages: DataFrame) -> Column:
    """A filter for the span of offsets that ``messages`` has in each broker partition."""
    spans = messages.groupBy(F.expr(f"seq div {PARTITION_SPAN}")).agg(F.min("seq"), F.max("seq")).collect()
    return reduce(Column.__or__, [F.col("seq").between(low, high) for _, low, high in spans], F.lit(False))


def append_readings(messages: DataFrame, batch_id: int, lh: Lakehouse) -> DataFrame:
    """Append the readings of a micro-batch that table ``bikes`` does not have yet, and return them.

    Messages are dealt by ranges of ``seq``, which the dedup reuses. Files then hold
    neighbouring offsets, so the search for replays reads only the files (by their
    statistics) that reach into the batch's own offsets."""
    table = lh.name(RAW_TABLE)
    session = messages.sparkSession
    if batch_id > 0:
        known = session.table(table).filter((F.col(BATCH_COLUMN) < batch_id) & _offsets_of(messages))
        messages = messages.join(known.select("seq"), "seq", "left_anti")
    parsed = parse_messages(messages.repartitionByRange("seq")).dropDuplicates(["seq"])
    write_batch(valid_readings(parsed), lh, RAW_TABLE, batch_id)
    return session.table(table).filter(F.col(BATCH_COLUMN) == batch_id)


def start_bike_fanout(
    messages: DataFrame, lh: Lakehouse, s: StreamSettings, results: Sequence[Result] = (), name: str = "bike_stream"
) -> StreamingQuery:
    """Append the readings of ``messages`` to table ``bikes`` and keep ``results`` current.

    The results belong to the stream's checkpoint: one that joins later counts from there on."""
    lh.create_if_absent(RAW_TABLE, RAW_DDL, partitioned_by=BATCH_COLUMN)

    def write(batch: DataFrame, batch_id: int) -> None:
        readings = append_readings(batch, batch_id, lh)
        for result in results:
            result.table.write(result.part(readings), batch_id)

    writer = messages.writeStream.queryName(name).option("checkpointLocation", f"{s.checkpoints}/{name}").foreachBatch(write)
    return with_trigger(writer, s.available_now, s.interval).start()
