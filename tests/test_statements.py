"""Statement-at-a-time operators against the one-pass change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshape.operators.changefeed import ChangeLog, apply_delete, apply_insert, apply_update
from lakeshape.plans.orders.jobs import FEED_COLUMNS, ORDERS
from tests.replay import bag

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "order_id int, customer string, amount double, status string"


def test_statements_one_at_a_time(spark):
    table = spark.createDataFrame([], SCHEMA)
    # made-up orders for the test, including a repeated id and a NULL amount
    table, c1 = apply_insert(table, spark.createDataFrame([(1, "Ann", 10.0, "Open"), (2, "Bo", None, "Open"), (1, "Ann", 10.0, "Open")], SCHEMA), 2, T0)
    table, c2 = apply_update(table, F.col("order_id") == 1, {"amount": F.lit(99.0)}, 3, T0)
    table, c3 = apply_update(table, F.col("amount") > 50, {"status": F.lit("Big"), "amount": F.col("amount") + 1}, 4, T0)
    table, c4 = apply_delete(table, F.col("amount").isNull(), 5, T0)
    table, c5 = apply_delete(table, F.col("order_id") == 2, 6, T0)
    assert bag(table.collect()) == bag([(1, "Ann", 100.0, "Big"), (1, "Ann", 100.0, "Big")])
    feed = c1.unionByName(c2).unionByName(c3).unionByName(c4).unionByName(c5)
    kinds = sorted((r._commit_version, r._change_type) for r in feed.collect())
    assert kinds == [
        (2, "insert"), (2, "insert"), (2, "insert"),
        (3, "update_postimage"), (3, "update_postimage"), (3, "update_preimage"), (3, "update_preimage"),
        (4, "update_postimage"), (4, "update_postimage"), (4, "update_preimage"), (4, "update_preimage"),
        (5, "delete"),
    ]


def test_statement_log_matches_single_statements(spark):
    # made-up statement log: insert, keyed update with a NULL field, keyed delete
    rows = [
        (1, 2, "INSERT", 1, "Ann", 10.0, "Open"),
        (2, 2, "INSERT", 2, "Bo", 20.0, "Open"),
        (3, 3, "UPDATE", 1, None, 15.0, None),
        (4, 4, "DELETE", 2, None, None, None),
        (5, 5, "UPDATE", 1, None, None, "Closed"),
    ]
    log = spark.createDataFrame(
        [(s, v, T0, k, o, c, a, st) for s, v, k, o, c, a, st in rows],
        "stmt_id long, version long, committed_at timestamp, kind string, order_id int, customer string, amount double, status string",
    )
    got = ChangeLog(log, ORDERS).changes().select(*FEED_COLUMNS)
    table = spark.createDataFrame([], SCHEMA)
    table, a = apply_insert(table, spark.createDataFrame([(1, "Ann", 10.0, "Open"), (2, "Bo", 20.0, "Open")], SCHEMA), 2, T0)
    table, b = apply_update(table, F.col("order_id") == 1, {"amount": F.lit(15.0)}, 3, T0)
    table, c = apply_delete(table, F.col("order_id") == 2, 4, T0)
    table, d = apply_update(table, F.col("order_id") == 1, {"status": F.lit("Closed")}, 5, T0)
    want = a.unionByName(b).unionByName(c).unionByName(d).select(*FEED_COLUMNS)
    assert bag(got.collect()) == bag(want.collect())
