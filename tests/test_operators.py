"""Building blocks against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakeshape.functions.json import json_field, parse_json_object
from lakeshape.operators import shaping
from lakeshape.operators.graph import connected_components
from lakeshape.operators.pairs import pair_counts
from lakeshape.operators.sequence import prefix_max_before, previous_value
from lakeshape.session import ensure_checkpoint_dir


def test_json_field_kinds(spark):
    bodies = ['{"s":"x","i":5,"q":"5","f":1.5,"n":null}', '{"s":3}', "[1,2]", "{bad", '  {"i":7}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("v", parse_json_object(F.col("body")))
    rows = df.select(
        F.col("v").isNotNull().alias("ok"),
        json_field(F.col("v"), "s", "string").alias("s"),
        json_field(F.col("v"), "i", "integer").alias("i"),
        json_field(F.col("v"), "q", "integer").alias("q"),
        json_field(F.col("v"), "f", "number").alias("f"),
        json_field(F.col("v"), "n", "integer").alias("n"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, "x", 5, None, 1.5, None),
        (True, None, None, None, None, None),
        (False, None, None, None, None, None),
        (False, None, None, None, None, None),
        (True, None, 7, None, None, None),
    ]


def test_shaping(spark):
    df = spark.createDataFrame([("A,BSL,F", "1 ", "x")], ["key", " 2022 ", "other"])
    out = shaping.split_to_columns(df, "key", ["freq", "projection", "sex", "geo"])
    assert out.columns == [" 2022 ", "other", "freq", "projection", "sex", "geo"]
    assert out.first().geo is None
    out = shaping.cast_year_columns(shaping.strip_column_names(shaping.reorder_columns(out, ["projection", "sex"])))
    assert out.columns == ["projection", "sex", "2022", "other", "freq", "geo"]
    assert out.first()["2022"] == 1
    recoded = df.select(shaping.recode_values(F.col("other"), {"x": "ex"}), shaping.recode_values(F.lit(None).cast("string"), {"x": "ex"}))
    assert tuple(recoded.first()) == ("ex", None)


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, None, 1, "a"), (1, 5, 2, "b"), (1, 5, 3, "c"), (2, None, 4, "d")], "k int, t int, n int, v string")
    got = sorted(tuple(r) for r in shaping.latest_per_key(df, ["k"], ["t", "n"]).collect())
    assert got == [(1, 5, 3, "c"), (2, None, 4, "d")]


def test_connected_components_long_chain(spark):
    ensure_checkpoint_dir(spark)
    n = 200
    nodes = spark.range(n).select(F.col("id").alias("node"))
    edges = spark.createDataFrame([(i + 1, i) for i in range(0, n - 1) if i != 99], "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {i: (0 if i < 100 else 100) for i in range(n)}


def test_pair_counts_brute_force(spark):
    rng = random.Random(7)
    rows = [(b, rng.randrange(12)) for b in range(300) for _ in range(rng.randrange(1, 9))]
    rows += [(999, p) for p in range(12)]  # one large basket with every item
    df = spark.createDataFrame(rows, "basket long, item long")
    baskets: dict[int, set[int]] = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    want: dict[tuple[int, int], int] = {}
    for items in baskets.values():
        s = sorted(items)
        for x in range(len(s)):
            for y in range(x + 1, len(s)):
                want[(s[x], s[y])] = want.get((s[x], s[y]), 0) + 1
    want = {k: v for k, v in want.items() if v >= 30}
    for block in (256, 3):
        got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "basket", "item", 30, block_size=block).collect()}
        assert got == want


def test_sequence_scans_brute_force(spark):
    rng = random.Random(3)
    rows = [(k, s, rng.randrange(1000), rng.randrange(5)) for k in range(3) for s in range(200)]
    df = spark.createDataFrame(rows, "k int, s long, t long, v long")
    got = {(r.k, r.s): r.prev for r in previous_value(df, ["k"], ["t", "s"], "v", F.floor(F.col("t") / 37)).collect()}
    want = {}
    for k in range(3):
        ordered = sorted((t, s, v) for kk, s, t, v in rows if kk == k)
        for i, (t, s, v) in enumerate(ordered):
            want[(k, s)] = ordered[i - 1][2] if i else None
    assert got == want
    got = {(r.k, r.s): r.mx for r in prefix_max_before(df, ["k"], "s", "t", F.floor(F.col("s") / 16), name="mx").collect()}
    want = {}
    for k in range(3):
        best = None
        for kk, s, t, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            want[(k, s)] = best
            best = t if best is None else max(best, t)
    assert got == want
