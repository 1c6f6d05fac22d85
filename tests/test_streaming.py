"""Streaming jobs over made-up micro-batches: late data, replays, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from lakeshape.plans.bikes.jobs import parse_readings, window_sums
from lakeshape.plans.common import job_lakehouse
from lakeshape.streaming import bikes
from lakeshape.streaming.relay import read_relayed, start_relay
from lakeshape.streaming.sinks import await_all

SCHEMA = "seq long, arrival_time timestamp, body string"
T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)


def message(seq, second, bikes_=1, dock="BP-1", street="Test Street"):
    # Made-up dock reading for the test.
    body = json.dumps({"BikepointID": dock, "Street": street, "Neighbourhood": "Test Area", "Latitude": 51.5,
                       "Longitude": -0.1, "No_Bikes": bikes_, "No_Empty_Docks": 3}, separators=(",", ":"))
    return (seq, T0 + dt.timedelta(seconds=second), body)


RUN1 = [message(1, 1, 3), message(2, 4, 4), message(3, 5, 10), message(4, 12, 1), (5, T0, "{not json")]
# run 2: a late reading (second 2), a replay of seq 3, a later reading, and a second dock
RUN2 = [message(6, 2, 100), message(3, 5, 10), message(7, 59, 1), message(8, 30, 7, dock="BP-2")]


@pytest.fixture()
def landing(spark):
    lh = job_lakehouse(spark, "test_stream")
    folder = lh.scratch("landing")

    def land(rows, name):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))

    return lh, folder, land


def _source(spark, folder):
    return spark.readStream.schema(SCHEMA).parquet(os.path.join(folder, "*"))


def _run(spark, lh, folder, *results):
    settings = bikes.StreamSettings(checkpoints=f"{lh.root}/_checkpoints")
    await_all([bikes.start_bike_fanout(_source(spark, folder), lh, settings, results)])


def _sums(df):
    return {(r.Street, r.Window_End_Time): r.SUM_No_Bikes for r in df.collect()}


def test_fanout_counts_late_rows_once_across_restart(spark, landing):
    lh, folder, land = landing
    windows = bikes.street_windows(lh)
    land(RUN1, "run1")
    _run(spark, lh, folder, windows)
    land(RUN2, "run2")
    _run(spark, lh, folder, windows)
    assert sorted(r.seq for r in lh.read(bikes.RAW_TABLE).collect()) == [1, 2, 3, 4, 6, 7, 8]
    got = _sums(windows.table.read())
    once = parse_readings(spark.createDataFrame(RUN1 + RUN2, SCHEMA).dropDuplicates(["seq"]))
    assert got == _sums(window_sums(once, "Street", "5 seconds"))
    start = T0.replace(tzinfo=None)
    assert got[("Test Street", start + dt.timedelta(seconds=5))] == 107.0  # seconds 1, 4 and the late second 2
    assert got[("Test Street", start + dt.timedelta(seconds=10))] == 10.0  # the replayed seq 3 counts once
    # a third start with no new input changes nothing
    _run(spark, lh, folder, windows)
    assert lh.read(bikes.RAW_TABLE).count() == 7
    # SQL users see one row per street and window by the table's name
    assert _sums(spark.sql(f"SELECT * FROM {lh.name('bikes_by_street')}")) == got


def test_reading_hours_late_counts_in_every_result(spark, landing):
    lh, folder, land = landing
    results = [bikes.street_windows(lh), bikes.street_hours(lh), bikes.neighbourhood_windows(lh), bikes.dock_state(lh)]
    land([message(1, 6 * 3600, 5)], "run1")
    _run(spark, lh, folder, *results)
    land([message(2, 2, 7), message(3, 3, None, street=None)], "run2")
    _run(spark, lh, folder, *results)
    streets, hours, areas, docks = (r.table.read() for r in results)
    start = T0.replace(tzinfo=None)
    assert lh.read(bikes.RAW_TABLE).count() == 3
    assert _sums(streets) == {
        ("Test Street", start + dt.timedelta(seconds=5)): 7.0,
        (None, start + dt.timedelta(seconds=5)): None,
        ("Test Street", start + dt.timedelta(hours=6, seconds=5)): 5.0,
    }
    assert _sums(hours)[("Test Street", start + dt.timedelta(minutes=15))] == 7.0
    assert sorted((r.bikes, r.readings) for r in areas.collect()) == [(5, 1), (7, 2)]
    assert _sums(bikes.sliding_minutes(streets))[("Test Street", start + dt.timedelta(seconds=60))] == 7.0
    assert [(r.seq, r.No_Bikes) for r in docks.collect()] == [(1, 5)]


def test_batch_that_runs_again_replaces_its_rows(spark, landing):
    lh, _, _ = landing
    windows = bikes.street_windows(lh)
    lh.create_if_absent(bikes.RAW_TABLE, bikes.RAW_DDL, partitioned_by="batch_id")
    for batch_id, rows in [(0, RUN1), (1, RUN2), (1, RUN2)]:
        readings = bikes.append_readings(spark.createDataFrame(rows, SCHEMA), batch_id, lh)
        windows.table.write(windows.part(readings), batch_id)
    assert sorted(r.seq for r in lh.read(bikes.RAW_TABLE).collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert sum(_sums(windows.table.read()).values()) == 126.0


def test_dock_state_ignores_older_reading(spark, landing):
    lh, folder, land = landing
    docks = bikes.dock_state(lh)
    land(RUN1, "run1")
    _run(spark, lh, folder, docks)
    assert {r.BikepointID: (r.seq, r.No_Bikes) for r in docks.table.read().collect()} == {"BP-1": (4, 1)}
    land(RUN2, "run2")
    _run(spark, lh, folder, docks)
    want = {"BP-1": (7, 1), "BP-2": (8, 7)}
    assert {r.BikepointID: (r.seq, r.No_Bikes) for r in docks.table.read().collect()} == want
    docks.table.compact()
    assert {r.BikepointID: (r.seq, r.No_Bikes) for r in docks.table.read().collect()} == want


def test_relay_restart_neither_loses_nor_repeats(spark, landing):
    lh, folder, land = landing
    sink, ck = lh.path("relay"), f"{lh.root}/_checkpoints/relay"
    land(RUN1, "run1")
    await_all([start_relay(_source(spark, folder), sink, ck)])
    land(RUN2, "run2")
    await_all([start_relay(_source(spark, folder), sink, ck)])
    await_all([start_relay(_source(spark, folder), sink, ck)])
    got = sorted(r.value for r in read_relayed(spark, sink).collect())
    assert got == sorted(b for _, _, b in RUN1 + RUN2)


def test_offset_and_sliding_windows(spark, landing):
    lh, folder, land = landing
    hours, windows = bikes.street_hours(lh), bikes.street_windows(lh)
    land(RUN1 + RUN2, "all")
    _run(spark, lh, folder, hours, windows)
    assert _sums(hours.table.read()) == {("Test Street", dt.datetime(2026, 3, 2, 8, 15)): 126.0}
    sliding = _sums(bikes.sliding_minutes(windows.table.read()))
    by_end = {end: total for (_, end), total in sliding.items()}
    assert by_end[T0.replace(tzinfo=None) + dt.timedelta(seconds=5)] == 107.0
    assert by_end[T0.replace(tzinfo=None) + dt.timedelta(seconds=60)] == 126.0  # every reading in [0, 60)
    assert len(by_end) == 23  # window ends every 5 s from second 5 to second 115


def test_compaction_keeps_results(spark, landing):
    lh, folder, land = landing
    windows = bikes.street_windows(lh)
    land(RUN1, "run1")
    _run(spark, lh, folder, windows)
    before = _sums(windows.table.read())
    windows.table.compact()
    assert _sums(windows.table.read()) == before
    land(RUN2, "run2")
    _run(spark, lh, folder, windows)
    once = parse_readings(spark.createDataFrame(RUN1 + RUN2, SCHEMA).dropDuplicates(["seq"]))
    want = _sums(window_sums(once, "Street", "5 seconds"))
    assert _sums(windows.table.read()) == want
    for _ in range(2):
        windows.table.compact()
        assert _sums(windows.table.read()) == want
