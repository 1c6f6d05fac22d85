"""The orders table and its change feed, driven by the log of statements run
against it (create, enable the feed, insert, update, delete).

The log is worked through once. What it gives is recorded in tables: the states of every row, the
changes by version, the current table, and snapshots of some earlier versions. The
reports read these tables, and of them only the versions they need.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.operators.changefeed import (
    CHANGE_COLUMNS,
    STATE_COLUMNS,
    ChangeLog,
    TableSpec,
    changes_of,
    net_rows,
    replay_report,
    rows_at,
)
from lakeshape.operators.sequence import running_totals
from lakeshape.plans.common import job_lakehouse
from lakeshape.session import materialize, run_dir
from lakeshape.sources.lakehouse import Lakehouse
from lakeshape.sources.tables import read_table

ORDERS = TableSpec(
    key="order_id",
    columns=["order_id", "customer", "amount", "status"],
    assignable=["amount", "status"],
    types={"order_id": "int", "customer": "string", "amount": "double", "status": "string"},
)
ORDERS_DDL = "order_id INT, customer STRING, amount DOUBLE, status STRING"
FEED_COLUMNS = [*ORDERS.columns, *CHANGE_COLUMNS]
# The change table is partitioned by ranges of versions, named by their first one.
VERSION_RANGE, VERSIONS_PER_RANGE = "_from_version", 1_000
FEED_DDL = f"{ORDERS_DDL}, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP, {VERSION_RANGE} BIGINT"

# The property the SET_PROPERTIES statement sets: it turns the change feed on.
CHANGE_FEED_PROPERTIES = {"delta.enableChangeDataFeed": "true"}

ORDERS_TABLE = "orders"
CHANGES_TABLE = "orders_changes"
STATES_TABLE = "orders_states"
SNAPSHOTS_TABLE = "orders_snapshots"
SNAPSHOT_EVERY = 5_000  # versions, at least
RECORDED = "lakeshape.recorded"  # table property: all tables are complete


def statements(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_statements")


def change_log(spark: SparkSession, base: str) -> ChangeLog:
    return ChangeLog(statements(spark, base), ORDERS)


def change_feed(spark: SparkSession, base: str) -> DataFrame:
    """The recorded change rows of all versions."""
    return read_recorded_feed(recorded_orders(spark, base))


def middle_version(spark: SparkSession, base: str) -> int:
    """The median of the distinct commit versions (a one-row aggregate); the
    default cut for the time-travel queries."""
    versions = statements(spark, base).select("version").distinct()
    return int(versions.agg(F.percentile_approx("version", 0.5, 10000)).first()[0])


def last_version(spark: SparkSession, base: str) -> int:
    return int(statements(spark, base).agg(F.max("version")).first()[0])


def create_orders_table(lh: Lakehouse) -> None:
    """Create the orders table unless it exists and turn its change feed on; an
    existing table and its rows are left alone."""
    lh.create_if_absent(ORDERS_TABLE, ORDERS_DDL)
    lh.set_properties(ORDERS_TABLE, CHANGE_FEED_PROPERTIES)


def order_table_properties(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Create the orders table if absent, enable its change feed if the statement log
    says so, and list the properties this job set."""
    lh = lakehouse or job_lakehouse(spark, "order_table_properties")
    lh.create_if_absent(ORDERS_TABLE, ORDERS_DDL)
    if not statements(spark, base).filter("kind = 'SET_PROPERTIES'").isEmpty():
        lh.set_properties(ORDERS_TABLE, CHANGE_FEED_PROPERTIES)
    props = lh.properties(ORDERS_TABLE)
    return props.filter(F.col("key").isin(list(CHANGE_FEED_PROPERTIES))).select("key", "value")


def capture_changes(spark: SparkSession, base: str, lh: Lakehouse) -> None:
    """Apply the statement log: create the orders table if absent, enable its
    change feed, append the change rows of versions not yet recorded to the
    append-only change table, and write the row states, the
    snapshots and the final table. Running it again records nothing twice."""
    create_orders_table(lh)
    lh.replace(change_log(spark, base).states(), STATES_TABLE)
    states = lh.read(STATES_TABLE)
    changes = changes_of(states, ORDERS.columns).select(*FEED_COLUMNS, version_range(F.col("_commit_version")).alias(VERSION_RANGE))
    lh.create_if_absent(CHANGES_TABLE, FEED_DDL, partitioned_by=VERSION_RANGE)
    recorded = lh.read(CHANGES_TABLE).agg(F.max("_commit_version")).first()[0]
    if recorded is not None:
        changes = changes.filter(F.col("_commit_version") > recorded)
    # REBALANCE lets AQE write each range's rows as few, evenly sized files and
    # still split a range that is very large.
    changes.hint("rebalance", VERSION_RANGE).write.insertInto(lh.name(CHANGES_TABLE))
    _write_snapshots(states, last_version(spark, base), lh)
    rows_at(states).select(*ORDERS.columns).hint("rebalance").write.insertInto(lh.name(ORDERS_TABLE), overwrite=True)


def version_range(version: Column | int) -> Column | int:
    """The first version of the range that ``version`` is in."""
    if isinstance(version, int):
        return version // VERSIONS_PER_RANGE * VERSIONS_PER_RANGE
    return F.floor(version / VERSIONS_PER_RANGE) * VERSIONS_PER_RANGE


def _write_snapshots(states: DataFrame, last: int, lh: Lakehouse) -> None:
    """The rows of the versions that ``_snapshot_versions`` picks, by version (``as_of``)."""
    picked = materialize(_snapshot_versions(states, last), lh.scratch("snapshot-versions"))
    number = picked.select("as_of", "number").filter("picked = 1")
    begun = picked.select(F.col("as_of").alias("first"), (F.col("number") - F.col("picked") + 1).alias("from"))
    ended = picked.select(F.col("as_of").alias("end"), (F.col("number") - F.col("picked")).alias("upto"))
    held = states.select(*ORDERS.columns, _next_step("valid_from_version").alias("first"), _next_step("valid_to_version").alias("end"))
    held = held.join(begun, "first").join(ended, "end", "left").withColumn("upto", F.coalesce("upto", F.lit(number.count())))
    held = held.filter(F.col("from") <= F.col("upto")).select(*ORDERS.columns, F.explode(F.sequence("from", "upto")).alias("number"))
    lh.create_if_absent(SNAPSHOTS_TABLE, f"{ORDERS_DDL}, as_of BIGINT", partitioned_by="as_of")
    held = held.join(number, "number").select(*ORDERS.columns, "as_of")
    held.hint("rebalance", "as_of").write.insertInto(lh.name(SNAPSHOTS_TABLE), overwrite=True)


def _next_step(version: str) -> Column:
    """The first multiple of ``SNAPSHOT_EVERY`` from ``version`` on."""
    return F.ceil(F.col(version) / SNAPSHOT_EVERY) * SNAPSHOT_EVERY


def _snapshot_versions(states: DataFrame, last: int) -> DataFrame:
    """Every ``SNAPSHOT_EVERY``-th version (``as_of``) with changes since the one before, whether it gets a snapshot (``picked``,
    1 or 0), and how many have one up to it (``number``).

    A snapshot is due when the changes since the last one come to half the rows of the table. So all snapshots
    together grow with the number of changes, not with versions times rows.
    """
    steps = states.select(F.explode(F.array(
        F.struct(_next_step("valid_from_version").alias("as_of"), F.lit(1).alias("step")),
        F.struct(_next_step("valid_to_version").alias("as_of"), F.lit(-1).alias("step")),
    )).alias("change")).select("change.*").filter("as_of is not null")
    steps = steps.groupBy("as_of").agg(F.count("*").alias("changes"), F.sum("step").alias("rows"))
    block = F.floor(F.col("as_of") / (SNAPSHOT_EVERY * VERSIONS_PER_RANGE))
    steps = running_totals(steps, "as_of", ["rows"], block)
    due = F.floor(2000 * F.col("changes") / F.greatest("rows", F.lit(1)))  # in thousandths of a snapshot
    steps = running_totals(steps.select("as_of", due.alias("due"), due.alias("total")), "as_of", ["total"], block)
    picked = (F.floor(F.col("total") / 1000) > F.floor((F.col("total") - F.col("due")) / 1000)) & (F.col("as_of") <= last)
    steps = steps.select("as_of", picked.cast("long").alias("picked"), picked.cast("long").alias("number"))
    return running_totals(steps, "as_of", ["number"], block)


def recorded_orders(spark: SparkSession, base: str) -> Lakehouse:
    """The tables recorded for the statement log below ``base``.

    They are written when the first job asks for them, and found by a checksum of the log: a log
    that has changed is recorded anew.
    """
    log = statements(spark, base)
    rows, checksum = log.agg(F.count("*"), F.sum(F.xxhash64(*log.columns).cast("decimal(38,0)"))).first()
    schema = f"orders_{hashlib.sha256(f'{rows} {checksum}'.encode()).hexdigest()[:16]}"
    if spark.catalog.databaseExists(schema):
        lh = Lakehouse(spark, spark.catalog.getDatabase(schema).locationUri, schema)
        if lh.exists(ORDERS_TABLE) and not lh.properties(ORDERS_TABLE).filter(F.col("key") == RECORDED).isEmpty():
            return lh
    else:
        lh = Lakehouse(spark, run_dir(spark, "orders"), schema)
    capture_changes(spark, base, lh)
    lh.set_properties(ORDERS_TABLE, {RECORDED: "true"})
    return lh


def read_recorded_feed(lh: Lakehouse, start: int | None = 0, end: int | None = None) -> DataFrame:
    """Change rows recorded in the change table from version ``start`` on (None: the first), up to ``end``; the
    filter on version ranges prunes the table's partitions."""
    feed = lh.read(CHANGES_TABLE)
    if start is not None:
        feed = feed.filter((F.col(VERSION_RANGE) >= version_range(start)) & (F.col("_commit_version") >= start))
    if end is not None:
        feed = feed.filter((F.col(VERSION_RANGE) <= end) & (F.col("_commit_version") <= end))
    return feed.select(*FEED_COLUMNS)


def read_recorded_table(lh: Lakehouse, version: int) -> DataFrame:
    """The orders table as of ``version``: the last snapshot up to it, and the changes since."""
    snapshots = lh.read(SNAPSHOTS_TABLE)
    as_of = snapshots.filter(F.col("as_of") <= version).agg(F.max("as_of")).first()[0]
    rows = read_recorded_feed(lh, None if as_of is None else as_of + 1, version).select(*ORDERS.columns, "_change_type")
    if as_of is not None:
        snapshot = snapshots.filter(F.col("as_of") == as_of).select(*ORDERS.columns, F.lit("insert").alias("_change_type"))
        rows = snapshot.unionByName(rows)
    return net_rows(rows, ORDERS.columns)


def order_change_capture(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """The change feed of the orders table, as recorded in its change table."""
    if lakehouse is None:
        return change_feed(spark, base)
    capture_changes(spark, base, lakehouse)
    return lakehouse.read(CHANGES_TABLE).select(*FEED_COLUMNS)


def order_table_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The orders table after every statement, as a bag."""
    return recorded_orders(spark, base).read(ORDERS_TABLE)


def order_table_at_version(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """The orders table as of ``version`` (default: the middle version)."""
    v = middle_version(spark, base) if version is None else version
    return read_recorded_table(recorded_orders(spark, base), v)


def order_row_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state of every order with the versions and times between which it held. An order inserted twice has two
    histories, and current states have no end."""
    return recorded_orders(spark, base).read(STATES_TABLE).select(*ORDERS.columns, *STATE_COLUMNS)


def order_change_replay_check(spark: SparkSession, base: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Whether the recorded changes reproduce the orders table at each version of the log."""
    lh = lakehouse or recorded_orders(spark, base)
    versions = statements(spark, base).select(F.col("version").cast("long").alias("version")).distinct()
    return replay_report(lh.read(STATES_TABLE), lh.read(CHANGES_TABLE), versions, ORDERS.columns)


def order_feed_since_version(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    """Change rows from commit version ``start`` on, inclusive."""
    return read_recorded_feed(recorded_orders(spark, base), start)


def order_change_audit(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    """Audit listing: change type, version, time, order id and amount."""
    return order_feed_since_version(spark, base, start).select(
        "_change_type", "_commit_version", "_commit_timestamp", "order_id", "amount"
    )


def order_table_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per commit version, newest first, with its change counts."""
    return change_log(spark, base).history(change_feed(spark, base))


def order_net_changes(spark: SparkSession, base: str, after: int | None = None, upto: int | None = None) -> DataFrame:
    """Per order id changed in versions ``(after, upto]``: rows before, rows after
    and the number of change rows (default range: middle version to the last)."""
    a = middle_version(spark, base) if after is None else after
    b = last_version(spark, base) if upto is None else upto
    lh = recorded_orders(spark, base)
    changed = (
        read_recorded_feed(lh, a + 1, b)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    before = read_recorded_table(lh, a).groupBy("order_id").agg(F.count(F.lit(1)).alias("rows_before"))
    after_ = read_recorded_table(lh, b).groupBy("order_id").agg(F.count(F.lit(1)).alias("rows_after"))
    zero = F.lit(0).cast("bigint")
    return (
        changed.join(before, "order_id", "left")
        .join(after_, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("rows_before", zero).alias("rows_before"),
            F.coalesce("rows_after", zero).alias("rows_after"),
            "changes",
        )
    )


def order_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows and total amount per status of the current orders table."""
    return order_table_snapshot(spark, base).groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total_amount")
    )


def order_status_flow(spark: SparkSession, base: str) -> DataFrame:
    """Per status and minute: orders that enter it, orders that leave it, and how many are in it then.

    An update of an order gives all its rows the same status or none a new one, so of the images before and after it,
    those that cancel out have not moved.
    """
    feed = change_feed(spark, base)
    step = F.when(F.col("_change_type").isin("insert", "update_postimage"), 1).otherwise(-1)
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("_commit_timestamp") / 60) * 60).alias("minute_start")
    moves = feed.groupBy("status", "order_id", "_commit_version", minute).agg(F.sum(step).alias("step")).filter("step != 0")
    moved = [F.sum(F.greatest(side * F.col("step"), F.lit(0))).alias(n) for side, n in ((1, "orders_in"), (-1, "orders_out"))]
    flow = moves.groupBy("status", "minute_start").agg(*moved)
    upto = Window.partitionBy("status").orderBy("minute_start")  # one row per minute
    return flow.withColumn("orders_held", F.sum(F.col("orders_in") - F.col("orders_out")).over(upto))
