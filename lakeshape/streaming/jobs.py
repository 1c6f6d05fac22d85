"""Streaming jobs run over landed feeds: each reads its source table as a file
stream, runs until it has caught up (``availableNow``), and returns what its sink
holds. Pointed at a live landing folder with ``available_now=False`` the same
queries run continuously."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans.bikes.jobs import READING_COLUMNS
from lakeshape.plans.common import job_lakehouse
from lakeshape.plans.orders import jobs as orders
from lakeshape.session import run_dir
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.sources.tables import stream_table
from lakeshape.streaming import bikes, events
from lakeshape.streaming import orders as order_streams
from lakeshape.streaming.relay import read_relayed, start_relay
from lakeshape.streaming.sinks import BATCH_COLUMN, await_all


def _bike_messages(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "bike_feed")


def _run_fanout(
    spark: SparkSession, base: str, job: str, lakehouse: Lakehouse | None, *results: Callable[[Lakehouse], bikes.Result]
) -> list[DataFrame]:
    """Run the bike stream until caught up: the raw readings, then each of ``results``.

    The tables can be queried by their names alone. With a ``lakehouse`` of an earlier run, the stream goes on where that one stopped."""
    lh = lakehouse or job_lakehouse(spark, job)
    kept = [result(lh) for result in results]
    settings = bikes.StreamSettings(checkpoints=f"{lh.root}/_checkpoints")
    await_all([bikes.start_bike_fanout(_bike_messages(spark, base), lh, settings, kept)])
    for table in (bikes.RAW_TABLE, *(k.table.name for k in kept)):
        lh.publish(table)
    return [lh.read(bikes.RAW_TABLE).select(*READING_COLUMNS), *(k.table.read() for k in kept)]


def bike_raw_ingest(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Typed readings appended to table ``bikes`` by the stream, with the street windows beside them."""
    return _run_fanout(spark, base, "bike_raw_ingest", lakehouse, bikes.street_windows)[0]


def bike_street_window_sums(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Per-street 5-second window sums: ``bikes_by_street``, the fan-out's second branch."""
    return _run_fanout(spark, base, "bike_street_window_sums", lakehouse, bikes.street_windows)[1]


def bike_neighbourhood_window_sums(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Bikes, empty docks and readings per neighbourhood in 5-second windows, from the stream."""
    return _run_fanout(spark, base, "bike_neighbourhood_window_sums", lakehouse, bikes.neighbourhood_windows)[1]


def bike_street_hourly_offset(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Bikes per street in one-hour windows starting a quarter past, from the stream."""
    return _run_fanout(spark, base, "bike_street_hourly_offset", lakehouse, bikes.street_hours)[1]


def bike_street_sliding_sums(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Bikes per street in one-minute windows sliding every five seconds, from the stream."""
    return bikes.sliding_minutes(_run_fanout(spark, base, "bike_street_sliding_sums", lakehouse, bikes.street_windows)[1])


def bike_dock_latest(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Latest reading per dock, from the dock-state table the stream keeps current."""
    return _run_fanout(spark, base, "bike_dock_latest", lakehouse, bikes.dock_state)[1]


def event_relay(spark: SparkSession, base: str) -> DataFrame:
    """Bike messages forwarded unchanged to a text sink, read back."""
    lh = job_lakehouse(spark, "event_relay")
    sink = lh.path("relay_out")
    await_all([start_relay(_bike_messages(spark, base), sink, f"{lh.root}/_checkpoints/relay")])
    return read_relayed(spark, sink)


def order_event_store(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Order changes sent as JSON messages and received into the typed table ``order_events``.

    With a ``lakehouse`` of an earlier run, only what is new since is sent and stored."""
    lh = lakehouse or job_lakehouse(spark, "order_event_store")
    sent, checkpoints = lh.path("order_messages"), f"{lh.root}/_checkpoints"
    await_all([order_streams.start_change_events(spark, orders.recorded_orders(spark, base), sent, f"{checkpoints}/messages")])
    messages = events.read_messages(spark, "text", {"path": sent})
    await_all([events.start_event_store(messages, lh, f"{checkpoints}/order_events")])
    lh.publish(events.ORDER_EVENTS_TABLE)
    return lh.read(events.ORDER_EVENTS_TABLE).drop(BATCH_COLUMN)


def order_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Stream the recorded order changes into JSON events."""
    sink = run_dir(spark, "order_change_events")
    await_all([order_streams.start_change_events(spark, orders.recorded_orders(spark, base), f"{sink}/events", f"{sink}/checkpoint")])
    return order_streams.read_events(spark, f"{sink}/events")


def order_change_stream_late_start(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """A change stream started after ``version`` (default: the middle version):
    the table at that version as inserts, then every later change."""
    v = orders.middle_version(spark, base) if version is None else version
    when = orders.statements(spark, base).filter(F.col("version") == v).agg(F.max("committed_at")).first()[0]
    sink, lh = run_dir(spark, "order_change_stream_late_start"), orders.recorded_orders(spark, base)
    await_all([order_streams.start_late_change_stream(spark, lh, v, when, f"{sink}/rows", f"{sink}/checkpoint")])
    return spark.read.parquet(f"{sink}/rows").select(*orders.FEED_COLUMNS)
