"""Order change feed against a brute-force statement-by-statement replay, and the
table, property and event jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshape.operators.changefeed import ChangeLog, net_rows, replay_report
from lakeshape.plans.common import job_lakehouse
from lakeshape.plans.orders import jobs as orders
from lakeshape.streaming import jobs as streams
from lakeshape.streaming.orders import change_payloads
from tests.replay import bag, replay, table_at


def _norm(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, sf0001, odd):
    base = sf0001 if request.param == "sf0.001" else odd
    stmts = [r.asDict() for r in orders.statements(spark, base).collect()]
    changes, tables = replay(stmts)
    return base, changes, tables


def test_feed_equals_replay(spark, case):
    base, changes, _ = case
    got = bag(_norm(r) for r in orders.change_feed(spark, base).collect())
    assert got == bag(_norm(c) for c in changes)


def test_snapshot_and_time_travel(spark, case):
    base, _, tables = case
    assert bag(orders.order_table_snapshot(spark, base).collect()) == bag(table_at(tables, 10**12))
    for v in sorted(tables)[::5] + [-1, 150]:
        assert bag(orders.order_table_at_version(spark, base, v).collect()) == bag(table_at(tables, v)), v


def test_feed_since_version_and_audit(spark, case):
    base, changes, tables = case
    start = sorted(tables)[len(tables) // 2]
    want = bag(_norm(c) for c in changes if c[5] >= start)
    assert bag(_norm(r) for r in orders.order_feed_since_version(spark, base, start).collect()) == want
    assert orders.order_feed_since_version(spark, base, max(tables) + 1).count() == 0
    audit = orders.order_change_audit(spark, base)
    assert audit.columns == ["_change_type", "_commit_version", "_commit_timestamp", "order_id", "amount"]
    want = bag((c[4], c[5], c[6], c[0], c[2]) for c in map(_norm, changes) if c[5] >= 1)
    assert bag(_norm(r) for r in audit.collect()) == want


def test_history_counts(spark, case):
    base, changes, tables = case
    rows = orders.order_table_history(spark, base).collect()
    assert [r.version for r in rows] == sorted(tables, reverse=True)
    for r in rows:
        mine = [c for c in changes if c[5] == r.version]
        assert r.rows_inserted == sum(1 for c in mine if c[4] == "insert")
        assert r.rows_updated == sum(1 for c in mine if c[4] == "update_postimage")
        assert r.rows_deleted == sum(1 for c in mine if c[4] == "delete")


def test_net_changes(spark, case):
    base, changes, tables = case
    versions = sorted(tables)
    a, b = versions[len(versions) // 3], versions[-2]
    got = {r.order_id: (r.rows_before, r.rows_after, r.changes) for r in orders.order_net_changes(spark, base, a, b).collect()}
    ids = {c[0] for c in changes if a < c[5] <= b and c[0] is not None}
    before, after = table_at(tables, a), table_at(tables, b)
    want = {
        i: (sum(1 for r in before if r[0] == i), sum(1 for r in after if r[0] == i), sum(1 for c in changes if c[0] == i and a < c[5] <= b))
        for i in ids
    }
    assert got == want


def test_status_summary(spark, case):
    base, _, tables = case
    final = table_at(tables, 10**12)
    got = {r.status: (r.rows, r.total_amount) for r in orders.order_status_summary(spark, base).collect()}
    want = {s: [r[2] for r in final if r[3] == s] for s in {r[3] for r in final}}
    assert {k: v[0] for k, v in got.items()} == {s: len(amounts) for s, amounts in want.items()}
    for status, amounts in want.items():
        known = [a for a in amounts if a is not None]
        assert got[status][1] == (pytest.approx(sum(known)) if known else None)


def test_changes_rebuild_every_version(spark, case):
    """Inserts and post-images minus deletes and pre-images rebuild each version."""
    base, _, tables = case
    feed = orders.change_feed(spark, base)
    for v in sorted(tables)[::7]:
        assert bag(net_rows(feed.filter(F.col('_commit_version') <= v), orders.ORDERS.columns).collect()) == bag(table_at(tables, v))


def test_capture_writes_tables_and_reruns_idempotently(spark, sf0001):
    lh = job_lakehouse(spark, "test_capture")
    first = orders.order_change_capture(spark, sf0001, lakehouse=lh).count()
    again = orders.order_change_capture(spark, sf0001, lakehouse=lh).count()
    assert first == again == orders.change_feed(spark, sf0001).count()
    assert bag(lh.read("orders").collect()) == bag(orders.order_table_snapshot(spark, sf0001).collect())
    props = {r.key: r.value for r in lh.properties("orders").collect()}
    assert props["delta.enableChangeDataFeed"] == "true"


def test_table_properties_job_is_repeatable(spark, sf0001):
    lh = job_lakehouse(spark, "test_props")
    one = [tuple(r) for r in orders.order_table_properties(spark, sf0001, lakehouse=lh).collect()]
    spark.sql(f"INSERT INTO {lh.name('orders')} VALUES (7, 'Kept', 1.0, 'Open')")
    two = [tuple(r) for r in orders.order_table_properties(spark, sf0001, lakehouse=lh).collect()]
    assert one == two == [("delta.enableChangeDataFeed", "true")]
    assert lh.read("orders").count() == 1


# A small script, made up for the test: three inserts, one update, one delete.
SCRIPT = [
    (1, 0, "CREATE", None, None, None, None),
    (2, 1, "SET_PROPERTIES", None, None, None, None),
    (3, 2, "INSERT", 71, "Quill Books", 12.25, "Draft"),
    (4, 2, "INSERT", 72, "Harbour Cafe", 48.5, "Draft"),
    (5, 3, "UPDATE", 71, None, 14.75, None),
    (6, 4, "DELETE", 72, None, None, None),
    (7, 5, "INSERT", 73, "Tin Works", 310.0, "Paid"),
]


def _script_frame(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, v, t0 + dt.timedelta(minutes=v), k, o, c, a, st) for s, v, k, o, c, a, st in SCRIPT]
    return spark.createDataFrame(
        rows, "stmt_id long, version long, committed_at timestamp, kind string, order_id int, customer string, amount double, status string"
    )


def test_small_script_feed_and_payload(spark):
    log = ChangeLog(_script_frame(spark), orders.ORDERS)
    feed = log.changes().select(*orders.FEED_COLUMNS)
    kinds = sorted((r.order_id, r._change_type, r._commit_version, r.amount) for r in feed.collect())
    assert kinds == [
        (71, "insert", 2, 12.25),
        (71, "update_postimage", 3, 14.75),
        (71, "update_preimage", 3, 12.25),
        (72, "delete", 4, 48.5),
        (72, "insert", 2, 48.5),
        (73, "insert", 5, 310.0),
    ]
    assert sorted(tuple(r) for r in log.table_at().collect()) == [(71, "Quill Books", 14.75, "Draft"), (73, "Tin Works", 310.0, "Paid")]
    payloads = [r.payload for r in change_payloads(feed, "UTC").filter("payload like '%update_postimage%'").collect()]
    assert payloads == [
        '{"operation":"update_postimage","order_id":71,"customer":"Quill Books","amount":14.75,"status":"Draft","eventTime":"2024-01-01T00:03:00.000Z"}'
    ]
    assert change_payloads(feed, "UTC").count() == 5


def test_payload_leaves_out_null_fields(spark):
    df = spark.createDataFrame(
        [(5, None, None, "Open", "insert", 1, dt.datetime(2024, 1, 1, 0, 0, 1, 500000, tzinfo=dt.timezone.utc))],
        "order_id int, customer string, amount double, status string, _change_type string, _commit_version long, _commit_timestamp timestamp",
    )
    text = change_payloads(df, spark.conf.get("spark.sql.session.timeZone")).first().payload
    assert text == '{"operation":"insert","order_id":5,"status":"Open","eventTime":"2024-01-01T00:00:01.500Z"}'


def test_change_event_stream_equals_batch(spark, sf0001):
    got = sorted(json.dumps(json.loads(r.payload), sort_keys=True) for r in streams.order_change_events(spark, sf0001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = sorted(
        json.dumps(json.loads(r.payload), sort_keys=True) for r in change_payloads(orders.change_feed(spark, sf0001), zone).collect()
    )
    assert got == want


def test_late_start_stream(spark, case):
    base, changes, tables = case
    v = orders.middle_version(spark, base)
    got = bag(_norm(r) for r in streams.order_change_stream_late_start(spark, base, v).collect())
    when = orders.statements(spark, base).filter(F.col("version") == v).agg(F.max("committed_at")).first()[0]
    first = [(*r, "insert", v, when) for r in table_at(tables, v)]
    want = bag(_norm(c) for c in first) + bag(_norm(c) for c in changes if c[5] > v)
    assert got == want


def test_recorded_feed_read_prunes_versions(spark, sf0001):
    lh = job_lakehouse(spark, "test_pruning")
    orders.capture_changes(spark, sf0001, lh)
    v = orders.middle_version(spark, sf0001)
    df = orders.read_recorded_feed(lh, v)
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters: [isnotnull(_from_version" in text and f">= {orders.version_range(v)})" in text
    want = orders.change_feed(spark, sf0001).filter(F.col("_commit_version") >= v)
    assert bag(_norm(r) for r in df.collect()) == bag(_norm(r) for r in want.collect())


def test_event_stream_restart_emits_only_new_changes(spark, sf0001):
    from lakeshape.streaming.orders import read_events, start_change_events
    from lakeshape.streaming.sinks import await_all

    lh = job_lakehouse(spark, "test_event_restart")
    orders.capture_changes(spark, sf0001, lh)
    sink, ck = lh.path("events"), f"{lh.root}/_checkpoints/events"
    await_all([start_change_events(spark, lh, sink, ck)])
    first = read_events(spark, sink).count()
    # a later commit, made up for the test: one insert and one delete at a new version
    last = orders.last_version(spark, sf0001)
    t = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    extra = spark.createDataFrame(
        [(424242, "Test Customer", 12.5, "Open", "insert", last + 1, t, 0), (424242, "Test Customer", 12.5, "Open", "delete", last + 2, t, 0)],
        "order_id int, customer string, amount double, status string, _change_type string, _commit_version long, _commit_timestamp timestamp, _from_version long",
    )
    extra.write.insertInto(lh.name(orders.CHANGES_TABLE))
    await_all([start_change_events(spark, lh, sink, ck)])
    await_all([start_change_events(spark, lh, sink, ck)])
    events = [json.loads(r.payload) for r in read_events(spark, sink).collect()]
    assert len(events) == first + 2
    new = sorted(e["operation"] for e in events if e["order_id"] == 424242)
    assert new == ["delete", "insert"]


def test_row_history_gives_the_table_of_every_version(spark, case):
    base, _, tables = case
    states = [tuple(r) for r in orders.order_row_history(spark, base).collect()]
    for v in [*sorted(tables)[::3], max(tables)]:
        assert bag(r[:4] for r in states if r[4] <= v and (r[5] is None or r[5] > v)) == bag(table_at(tables, v))
    assert all(r[5] is None or (r[5] > r[4] and r[7] >= r[6]) for r in states)


def test_replay_check_finds_a_lost_and_a_doubled_change(spark, case):
    base, _, tables = case
    lh = job_lakehouse(spark, "test_replay_check")
    orders.capture_changes(spark, base, lh)
    report = {r.version: r for r in orders.order_change_replay_check(spark, base, lh).collect()}
    assert {v: r.table_rows for v, r in report.items()} == {v: len(rows) for v, rows in tables.items()}
    assert all(r.reproduces and r.missing_rows == r.extra_rows == 0 for r in report.values())
    states, changes = lh.read(orders.STATES_TABLE), lh.read(orders.CHANGES_TABLE).cache()
    versions = orders.statements(spark, base).select("version").distinct()
    one = changes.filter("_change_type = 'insert' and amount is not null").orderBy(F.desc("_commit_version")).limit(1).cache()
    cut = one.first()._commit_version
    for wrong, side in ((changes.exceptAll(one), "missing_rows"), (changes.unionByName(one), "extra_rows")):
        for r in replay_report(states, wrong, versions, orders.ORDERS.columns).collect():
            assert r.reproduces == (r.version < cut)
            assert (r.missing_rows, r.extra_rows) == ((0, 0) if r.version < cut else (1, 0) if side == "missing_rows" else (0, 1))


def test_time_travel_reads_one_snapshot_and_the_changes_since(spark, sf0001, monkeypatch):
    monkeypatch.setattr(orders, "SNAPSHOT_EVERY", 300)
    lh = job_lakehouse(spark, "test_snapshots")
    orders.capture_changes(spark, sf0001, lh)
    _, tables = replay([r.asDict() for r in orders.statements(spark, sf0001).collect()])
    for v in (-1, 0, 299, 300, 750, 10**6):
        known = orders.read_recorded_table(lh, min(v, max(tables)))
        assert bag(known.collect()) == bag(table_at(tables, v))
    monkeypatch.setattr(orders, "VERSIONS_PER_RANGE", 200)
    lh = job_lakehouse(spark, "test_version_ranges")
    orders.capture_changes(spark, sf0001, lh)
    table = orders.read_recorded_table(lh, 750)
    assert bag(table.collect()) == bag(table_at(tables, 750))
    text = table._jdf.queryExecution().toString()
    assert "as_of" in text and "600" in text
    read = [line for line in text.splitlines() if "FileScan" in line]
    assert read and all("PartitionFilters: [isnotnull(" in line for line in read)


def test_snapshots_grow_with_the_changes_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(orders, "SNAPSHOT_EVERY", 2)
    t0 = dt.datetime(2024, 1, 1)
    rows = [(v, v, t0, "INSERT", v, "Ann", 1.0, "Open") for v in range(400)]
    rows += [(v, v, t0, "DELETE" if v % 3 else "UPDATE", v - 400, None, 2.0, None) for v in range(400, 790)]
    schema = "stmt_id long, version long, committed_at timestamp, kind string, order_id int, customer string, amount double, status string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/order_statements.parquet")
    lh = job_lakehouse(spark, "test_snapshot_growth")
    orders.capture_changes(spark, str(tmp_path), lh)
    assert 400 < lh.read(orders.SNAPSHOTS_TABLE).count() < 4 * lh.read(orders.CHANGES_TABLE).count()
    log = orders.change_log(spark, str(tmp_path))
    for v in (0, 1, 7, 399, 500, 789):
        assert bag(orders.read_recorded_table(lh, v).collect()) == bag(log.table_at(v).collect())


def test_one_order_changed_ten_thousand_times(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for v in range(30_000):  # insert, update, delete, and again
        kind = ("INSERT", "UPDATE", "DELETE")[v % 3]
        rows.append((v, v, t0, kind, 5, "Ann" if kind == "INSERT" else None, float(v) if kind != "DELETE" else None, "Open" if kind == "INSERT" else None))
    log = ChangeLog(spark.createDataFrame(rows, "stmt_id long, version long, committed_at timestamp, kind string, order_id int, customer string, amount double, status string"), orders.ORDERS)
    states = log.states().collect()
    assert len(states) == 20_000
    assert all(r.valid_to_version == r.valid_from_version + 1 and r.amount == r.valid_from_version for r in states)


def test_status_flow_follows_every_row(spark, case):
    base, changes, tables = case
    want: dict[tuple, list[int]] = {}
    moves = [(c[3], "out" if c[4] == "delete" else "in", c[6]) for c in changes if c[4] in ("insert", "delete")]
    images = [c for c in changes if c[4].startswith("update")]
    for before, after in zip(images[::2], images[1::2], strict=True):  # the replay lists them in pairs
        if before[3] != after[3]:
            moves += [(before[3], "out", before[6]), (after[3], "in", after[6])]
    for status, side, when in moves:
        want.setdefault((status, when.replace(second=0, microsecond=0, tzinfo=None)), [0, 0])[side == "out"] += 1
    found = orders.order_status_flow(spark, base).collect()
    assert {(r.status, r.minute_start): [r.orders_in, r.orders_out] for r in found} == want
    last = {r.status: r.orders_held for r in sorted(found, key=lambda r: r.minute_start)}
    final = bag((r[3],) for r in table_at(tables, 10**12))
    assert {(s,): n for s, n in last.items() if n} == dict(final)
