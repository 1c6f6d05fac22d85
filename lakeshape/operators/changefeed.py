"""Row-level change feed of a keyed table driven by a log of statements.

The statement log holds one row per statement target: ``stmt_id``, ``version``,
``committed_at``, ``kind`` (``INSERT``, ``UPDATE``, ``DELETE`` or a kind that
changes no rows) and the table's columns. ``UPDATE`` and ``DELETE`` match rows
whose key equals the target's key; ``UPDATE`` assigns its non-NULL fields.

Instead of replaying the versions one by one, all statements on a key are scanned in
version order, once each way. The scan tells every statement which one changes or deletes the
key's rows next, and what was last assigned before it. A row then has a state from its insert on
and from each update until its next change, and everything else follows from these
states: the change feed, the table at any version and its history. A key's scan is split by
ranges of versions, so a key with very many statements keeps no task busy alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.operators.sequence import nearest_values, running_totals

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
CHANGE_COLUMNS = ["_change_type", "_commit_version", "_commit_timestamp"]
STATE_COLUMNS = ["valid_from_version", "valid_to_version", "valid_from", "valid_to"]
VERSIONS_PER_SCAN = 10_000


@dataclass(frozen=True)
class TableSpec:
    """The table the statements run against: its key, all value columns in table
    order (key included), and the columns an update may assign."""

    key: str
    columns: Sequence[str]
    assignable: Sequence[str]
    types: dict[str, str]


class ChangeLog:
    """Change feed, table versions and history derived from a statement log."""

    def __init__(self, statements: DataFrame, spec: TableSpec) -> None:
        self.s = statements
        self.spec = spec

    def _events(self) -> DataFrame:
        """Statements that touch rows of a key. Of several updates of a key in one version, the one
        with the largest ``stmt_id`` counts."""
        k, types = self.spec.key, self.spec.types
        values = F.struct(*[F.col(c).cast(types[c]).alias(c) for c in self.spec.columns]).alias("row")
        s = self.s.filter(F.col(k).isNotNull()).select(F.col(k).cast(types[k]).alias("key"), F.col("version").cast("long").alias("v"), F.col("committed_at").alias("at"), "kind", "stmt_id", values)
        inserts = s.filter(F.col("kind") == INSERT)
        others = s.filter(F.col("kind").isin(UPDATE, DELETE)).groupBy("key", "v", "kind").agg(F.max(F.struct("stmt_id", "at", "row")).alias("last"))
        return inserts.unionByName(others.select("key", "v", "kind", "last.*")).drop("stmt_id")

    def states(self) -> DataFrame:
        """Every state of every row: its values, ``valid_from_version``, ``valid_to_version``, ``valid_from``
        and ``valid_to`` (NULL while current), and what began and ended it (``begun``, ``ended``)."""
        block = F.floor(F.col("v") / VERSIONS_PER_SCAN)
        changed = F.when(F.col("kind") != INSERT, F.struct("v", "at", "kind"))
        deleted = F.when(F.col("kind") == DELETE, F.col("v"))
        events = nearest_values(self._events(), ["key"], "v", {"next": changed, "end": deleted}, block, later=True)
        assigned = {
            f"last_{c}": F.when((F.col("kind") == UPDATE) & F.col(f"row.{c}").isNotNull(), F.struct("v", F.col(f"row.{c}").alias("value")))
            for c in self.spec.assignable
        }
        updates = nearest_values(events.filter(F.col("kind") == UPDATE), ["key"], "v", assigned, block)
        # a row and an update belong together if the same delete, or none, ends both
        inserts = events.filter(F.col("kind") == INSERT).withColumn("end", F.coalesce("end", F.lit(-1)))
        updates = updates.withColumn("end", F.coalesce("end", F.lit(-1))).select(
            "key", "end", F.col("v").alias("u"), F.col("at").alias("u_at"), F.col("next").alias("u_next"), F.col("row").alias("new"), *assigned
        )
        updated = inserts.join(updates, ["key", "end"]).filter(F.col("u") > F.col("v"))

        def value(c: str) -> Column:
            if c not in self.spec.assignable:
                return F.col(f"row.{c}")
            before = F.when(F.col(f"last_{c}.v") > F.col("v"), F.col(f"last_{c}.value"))
            return F.coalesce(F.col(f"new.{c}"), before, F.col(f"row.{c}")).alias(c)

        def span(start: str, at: str, following: str, begun: str) -> list[Column]:
            return [
                F.col(start).alias("valid_from_version"),
                F.col(f"{following}.v").alias("valid_to_version"),
                F.col(at).alias("valid_from"),
                F.col(f"{following}.at").alias("valid_to"),
                F.lit(begun).alias("begun"),
                F.when(F.col(f"{following}.kind") == UPDATE, "update_preimage").when(F.col(f"{following}.kind") == DELETE, "delete").alias("ended"),
            ]

        first = inserts.select(*[F.col(f"row.{c}") for c in self.spec.columns], *span("v", "at", "next", "insert"))
        later = updated.select(*[value(c) for c in self.spec.columns], *span("u", "u_at", "u_next", "update_postimage"))
        return first.unionByName(later).unionByName(self._without_key())

    def _without_key(self) -> DataFrame:
        """Inserted rows whose key is NULL: no statement matches them again."""
        rows = self.s.filter((F.col("kind") == INSERT) & F.col(self.spec.key).isNull())
        values = [F.col(c).cast(self.spec.types[c]).alias(c) for c in self.spec.columns]
        none = [F.lit(None).cast(t).alias(n) for n, t in (("valid_to_version", "long"), ("valid_to", "timestamp"), ("ended", "string"))]
        begun = [F.col("version").cast("long").alias("valid_from_version"), F.col("committed_at").alias("valid_from"), F.lit("insert").alias("begun")]
        return rows.select(*values, *begun, *none)

    # -- outputs --------------------------------------------------------------------
    def changes(self) -> DataFrame:
        """The change feed: table columns plus ``_change_type``, ``_commit_version``
        and ``_commit_timestamp``, one row per change."""
        return changes_of(self.states(), self.spec.columns)

    def table_at(self, version=None) -> DataFrame:
        """The table after every statement up to ``version`` (all when None), as a bag."""
        return rows_at(self.states(), version).select(*self.spec.columns)

    def history(self, changes: DataFrame | None = None) -> DataFrame:
        """One row per version, newest first: time, operation and change counts."""
        changes = self.changes() if changes is None else changes
        counts = changes.groupBy(F.col("_commit_version").alias("version")).agg(
            F.count_if(F.col("_change_type") == "insert").alias("rows_inserted"),
            F.count_if(F.col("_change_type") == "update_postimage").alias("rows_updated"),
            F.count_if(F.col("_change_type") == "delete").alias("rows_deleted"),
        )
        versions = self.s.groupBy(F.col("version").cast("bigint").alias("version")).agg(
            F.max("committed_at").alias("timestamp"), F.max("kind").alias("operation")
        )
        zero = F.lit(0).cast("bigint")
        return (
            versions.join(counts, "version", "left")
            .select(
                "version",
                "timestamp",
                "operation",
                *[F.coalesce(c, zero).alias(c) for c in ["rows_inserted", "rows_updated", "rows_deleted"]],
            )
            .orderBy(F.col("version").desc())
        )


def changes_of(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The change rows that begin and end ``states``."""
    begin = F.struct(F.col("begun").alias("_change_type"), F.col("valid_from_version").alias("_commit_version"), F.col("valid_from").alias("_commit_timestamp"))
    end = F.struct(F.col("ended").alias("_change_type"), F.col("valid_to_version").alias("_commit_version"), F.col("valid_to").alias("_commit_timestamp"))
    bounds = F.when(F.col("ended").isNull(), F.array(begin)).otherwise(F.array(begin, end))
    return states.select(*columns, F.explode(bounds).alias("_change")).select(*columns, "_change.*")


def rows_at(states: DataFrame, version=None) -> DataFrame:
    """The states that hold at ``version`` (now when None)."""
    if version is None:
        return states.filter(F.col("valid_to_version").isNull())
    ended = F.col("valid_to_version").isNotNull() & (F.col("valid_to_version") <= version)
    return states.filter((F.col("valid_from_version") <= version) & ~ended)


def net_rows(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The bag of rows that ``changes`` leave: inserts and post-images add a copy of their row, deletes and
    pre-images take one."""
    net = changes.groupBy(*columns).agg(F.sum(_sign()).alias("_copies")).filter("_copies > 0")
    return net.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")).drop("_copy")


def _sign() -> Column:
    kind = F.col("_change_type")
    return F.when(kind.isin("insert", "update_postimage"), 1).when(kind.isin("delete", "update_preimage"), -1).otherwise(0)


def replay_report(states: DataFrame, changes: DataFrame, versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whether replaying ``changes`` gives the table of each of ``versions`` (column ``version``).

    The table is what ``states`` say. Both sides add to and take from the number of copies of each distinct row. Only where
    they differ is the difference carried on from version to version, so changes that are complete cost one aggregate.
    Gives ``version``, ``table_rows``, ``missing_rows``, ``extra_rows`` and ``reproduces``.
    """
    own = changes_of(states, columns)
    table = own.select(*columns, F.col("_commit_version").alias("version"), _sign().alias("table"), F.lit(0).alias("replay"))
    replay = changes.select(*columns, F.col("_commit_version").alias("version"), F.lit(0).alias("table"), _sign().alias("replay"))
    steps = table.unionByName(replay).groupBy(*columns, "version").agg(F.sum("table").alias("table"), F.sum(F.col("table") - F.col("replay")).alias("step"))
    off = steps.filter(F.col("step") != 0).withColumn("row", F.struct(*columns))
    upto = Window.partitionBy("row").orderBy("version")
    off = off.withColumn("after", F.sum("step").over(upto)).withColumn("before", F.col("after") - F.col("step"))
    gained = [(F.greatest(side * F.col("after"), F.lit(0)) - F.greatest(side * F.col("before"), F.lit(0))).alias(n) for side, n in ((1, "missing_rows"), (-1, "extra_rows"))]
    zero = F.lit(0).cast("long")
    parts = steps.select("version", F.col("table").alias("table_rows"), zero.alias("missing_rows"), zero.alias("extra_rows"))
    parts = parts.unionByName(off.select("version", zero.alias("table_rows"), *gained))
    parts = parts.unionByName(versions.select("version", *[zero.alias(n) for n in ("table_rows", "missing_rows", "extra_rows")]))
    counts = ["table_rows", "missing_rows", "extra_rows"]
    summed = parts.groupBy("version").agg(*[F.sum(c).alias(c) for c in counts])
    totals = running_totals(summed, "version", counts, F.floor(F.col("version") / VERSIONS_PER_SCAN))
    totals = totals.join(versions.distinct(), "version", "left_semi")
    return totals.withColumn("reproduces", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


# -- one statement at a time ----------------------------------------------------------
# For applying a single statement to a table held as a DataFrame. Each returns the
# next table and the change rows of that statement; the version and commit time are
# given by the caller, so results are repeatable. Predicates and assignments must be
# deterministic, since both outputs evaluate them.


def _stamp(df: DataFrame, kind: str, version: int, committed_at) -> DataFrame:
    return df.select(
        "*",
        F.lit(kind).alias("_change_type"),
        F.lit(version).cast("bigint").alias("_commit_version"),
        F.lit(committed_at).cast("timestamp").alias("_commit_timestamp"),
    )


def apply_insert(table: DataFrame, rows: DataFrame, version: int, committed_at) -> tuple[DataFrame, DataFrame]:
    """``INSERT``: rows are appended (duplicates allowed), one ``insert`` change each."""
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])
    return table.unionByName(rows), _stamp(rows, "insert", version, committed_at)


def apply_update(
    table: DataFrame, predicate, assignments: dict, version: int, committed_at
) -> tuple[DataFrame, DataFrame]:
    """``UPDATE ... SET c = v WHERE p``: every assignment reads the old row; a row
    whose predicate is NULL is left alone. Changes are a pre- and a post-image
    per matched row."""
    hit = F.coalesce(predicate, F.lit(False))
    new_values = {c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()}
    nxt = table.withColumns(new_values)
    matched = table.filter(hit)
    post = matched.withColumns(assignments)
    changes = _stamp(matched, "update_preimage", version, committed_at).unionByName(
        _stamp(post, "update_postimage", version, committed_at)
    )
    return nxt, changes


def apply_delete(table: DataFrame, predicate, version: int, committed_at) -> tuple[DataFrame, DataFrame]:
    """``DELETE ... WHERE p``: matched rows go, one ``delete`` change each with the
    old values; a NULL predicate keeps the row."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.filter(~hit), _stamp(table.filter(hit), "delete", version, committed_at)
