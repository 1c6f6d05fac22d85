"""Nearest docks, processing delays and empty spells against brute force. All readings and batches are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from lakeshape.operators.nearest import nearest_target
from lakeshape.operators.ranges import least_covering
from lakeshape.plans.bikes import jobs as bikes

T0 = dt.datetime(2026, 3, 2)


def apart(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def test_nearest_target_matches_brute_force(spark):
    made = random.Random(1)

    def around(lat: float, lon: float, spread: float, count: int) -> list[tuple]:
        return [(max(-90.0, min(90.0, lat + made.uniform(-spread, spread))), (lon + made.uniform(-spread, spread) + 180) % 360 - 180) for _ in range(count)]

    spots = [*around(51.5, 0, 0.1, 60), *around(0, 180, 0.5, 30), *around(90, 0, 3, 30), *around(-90, 40, 3, 10), *around(0, 0, 80, 40)]
    targets = [(f"t{i}", *p) for i, p in enumerate(made.sample(spots, 90))] + [("pole", 90.0, 12.0), ("line", 0.0, -180.0)]
    targets += [(f"a{i}", *t[1:]) for i, t in enumerate(targets[:5])]  # same place, earlier name
    places = [(f"p{i}", *p) for i, p in enumerate([*spots, (90.0, -100.0), (-90.0, 0.0), (0.0, 180.0), (20.0, 20.0)])]
    frames = [spark.createDataFrame(rows, "dock string, latitude double, longitude double") for rows in (places, targets)]
    result = nearest_target(*frames, "dock")
    assert "Cartesian" not in (plan := result._jdf.queryExecution().toString()) and "NestedLoop" not in plan
    found = {r.dock: (r.nearest, r.distance) for r in result.collect()}
    assert len(found) == len(places)
    for name, lat, lon in places:
        distances = {t: apart((lat, lon), (a, b)) for t, a, b in targets}
        least = min(distances.values())
        assert found[name][1] == pytest.approx(least, abs=1e-4)
        assert distances[found[name][0]] == pytest.approx(least, abs=1e-4)
    same = {t[1:]: f"a{i}" for i, t in enumerate(targets[:5])}
    for name, lat, lon in places:
        assert (lat, lon) not in same or found[name][0] == same[lat, lon]


def test_least_covering_range_matches_brute_force(spark):
    made = random.Random(2)
    numbers = [made.choice([made.randrange(3000), made.randrange(10**12)]) for _ in range(600)] + [0, 255, 256, 10**12]
    ranges = [(0, 10**12, 900), (256, 511, 3), (5, 4, 1), (255, 256, 2), (10**10, 10**12 - 7, 500)]
    for _ in range(200):
        first = made.choice([made.randrange(3000), made.randrange(10**12)])
        ranges.append((first, first + made.choice([0, 5, 300, 20_000, 10**9]), made.randrange(1000)))
    frame = spark.createDataFrame([(n,) for n in numbers], "number long")
    for some in (ranges, ranges[1:4], []):
        result = least_covering(frame, "number", spark.createDataFrame(some, "first long, last long, value long"), "value", "least")
        assert "NestedLoop" not in (plan := result._jdf.queryExecution().toString()) and "Cartesian" not in plan
        want = sorted((n, min((v for a, b, v in some if a <= n <= b), default=-1)) for n in numbers)
        assert sorted((r.number, -1 if r.least is None else r.least) for r in result.collect()) == want


def test_numbers_are_shuffled_without_their_block(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        ranges = spark.createDataFrame([(0, 9, 1)], "first long, last long, value long")
        result = least_covering(spark.range(10).toDF("number"), "number", ranges, "value", "least")
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "LeftOuter" in plan and "Exchange hashpartitioning(FLOOR(" in plan


def land(spark, folder, feed: list[tuple], progress: list[tuple] = ()) -> str:
    spark.createDataFrame(feed, "seq long, arrival_time timestamp, body string").write.parquet(f"{folder}/bike_feed.parquet")
    spark.createDataFrame(list(progress), "batch_id long, first_seq long, last_seq long, processed_at timestamp").write.parquet(f"{folder}/bike_progress.parquet")
    return str(folder)


def test_delays_count_each_message_once(spark, tmp_path):
    at = [T0 + dt.timedelta(seconds=s) for s in range(200)]
    feed = [(i, at[i], "x") for i in range(100)] + [(3, at[3], "x"), (10**10 + 5, at[0], "x")]
    base = land(spark, tmp_path, feed, [(1, 0, 49, at[60]), (2, 0, 49, at[150]), (3, 50, 89, at[55])])
    found = {(r.broker_partition, r.minute_start): r for r in bikes.bike_stream_lag(spark, base).collect()}
    assert len(found) == 3
    first = found[0, T0]
    assert (first.messages, first.unprocessed, first.max_delay) == (60, 0, 60.0)
    assert first.mean_delay == pytest.approx(sum([60 - i for i in range(50)] + [55 - i for i in range(50, 60)]) / 60)
    assert first.p99_delay == 60.0
    assert (found[0, at[60]].unprocessed, found[0, at[60]].max_delay) == (10, -5.0)
    assert found[1, T0][3:] == (1, None, None, None)


def test_spells_reach_over_many_hours(spark):
    made = random.Random(3)
    rows = []
    for seq in range(4000):
        dock = made.choice(["a", "a", "a", "b", None])
        full = made.random() < (0.02 if dock == "a" else 0.6)
        rows.append((seq, T0 + dt.timedelta(minutes=made.randrange(0, 3000)), dock, made.choice([1, 2, None]) if full else 0))
    found = sorted(map(tuple, bikes.empty_spells(spark.createDataFrame(rows, "seq long, arrival_time timestamp, BikepointID string, No_Bikes long")).collect()))
    want = []
    for dock in ("a", "b"):
        spell = None
        for at, seq, count in sorted((at, seq, count) for seq, at, d, count in rows if d == dock and count is not None):
            if count == 0:
                spell = [*spell[:4], spell[4] + 1] if spell else [dock, seq, at, None, 1]
            elif spell:
                want.append((*spell[:3], at, spell[4], (at - spell[2]).total_seconds()))
                spell = None
        want += [(*spell, None)] if spell else []
    assert found == sorted(want)
    assert max(r[5] or 0 for r in found) > 3 * 3600


def test_spells_of_readings_without_a_time(spark):
    at = [T0 + dt.timedelta(minutes=m) for m in range(0, 300, 50)]
    rows = [(5, None, "a", 0), (6, None, "a", 0), (1, at[0], "a", 0), (2, at[3], "a", 4), (3, at[4], "a", 0)]
    rows += [(7, None, "b", 0), (8, at[1], "b", 2), (9, None, "c", 0), (10, None, "c", 3), (11, at[1], "c", 0), (12, at[2], "c", 1)]
    found = bikes.empty_spells(spark.createDataFrame(rows, "seq long, arrival_time timestamp, BikepointID string, No_Bikes long")).collect()
    want = {("a", 5, None, at[3], 3, None), ("a", 3, at[4], None, 1, None), ("b", 7, None, None, 1, None)}
    want |= {("c", 9, None, None, 1, None), ("c", 11, at[1], at[2], 1, 3000.0)}
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_spells_order_the_readings_once(spark):
    readings = spark.createDataFrame([], "seq long, arrival_time timestamp, BikepointID string, No_Bikes long")
    plan = bikes.empty_spells(readings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2  # the readings within their spans, then what the spans hand on


def test_empty_docks_find_a_stocked_one(spark, tmp_path):
    def reading(seq: int, dock: str, place: tuple, count: int) -> tuple:
        body = {"BikepointID": dock, "Street": f"{dock} Street", "Latitude": place[0], "Longitude": place[1], "No_Bikes": count}
        return seq, T0 + dt.timedelta(seconds=seq), json.dumps(body)

    feed = [reading(1, "A", (51.5, 0.0), 4), reading(2, "A", (51.5, 0.0), 0), reading(3, "B", (51.5, 0.01), 3), reading(4, "C", (51.5, 0.001), 0)]
    feed += [reading(5, "D", (95.0, 0.0), 0), reading(6, "E", (None, 0.0), 9)]
    found = {r.BikepointID: r for r in bikes.bike_nearest_stocked_dock(spark, land(spark, tmp_path / "some", feed)).collect()}
    assert {d: (r.nearest_dock, r.nearest_street, r.nearest_bikes) for d, r in found.items()} == {d: ("B", "B Street", 3) for d in "AC"}
    assert found["A"].distance_m == pytest.approx(apart((51.5, 0), (51.5, 0.01)))
    none = bikes.bike_nearest_stocked_dock(spark, land(spark, tmp_path / "none", [feed[1]])).collect()
    assert [tuple(r) for r in none] == [("A", None, None, None, None)]
