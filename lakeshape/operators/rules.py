"""Table rules (NOT NULL, character length, 32-bit range) checked over DataFrames.

A Parquet table accepts rows that a warehouse definition would reject, so the
rules are checked as expressions: one aggregate of ``count_if`` per rule for the
report, and one array of broken-rule names per row for conform/quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ColumnDef:
    """One column of a table definition: declared type, ``NOT NULL`` and, for text,
    the maximum length in characters."""

    name: str
    type: str
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str  # not_null | max_length | int_range
    breaks: Column  # true when a row breaks the rule


def rules_for(df: DataFrame, columns: list[ColumnDef]) -> list[Rule]:
    """Rules of a definition against the stored columns of ``df``: ``not_null`` for
    NOT NULL columns, ``max_length`` for bounded text (NULL passes), and
    ``int_range`` for columns declared ``int`` but stored wider (NULL passes)."""
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out: list[Rule] = []
    for c in columns:
        col = F.col(c.name)
        if c.not_null:
            out.append(Rule(c.name, "not_null", col.isNull()))
    for c in columns:
        if c.max_length is not None:
            out.append(Rule(c.name, "max_length", F.coalesce(F.char_length(c.name) > c.max_length, F.lit(False))))
    for c in columns:
        if c.type == "int" and stored.get(c.name) in ("bigint", "decimal(38,0)", "decimal(20,0)"):
            col = F.col(c.name)
            out.append(Rule(c.name, "int_range", F.coalesce(~col.between(INT32_MIN, INT32_MAX), F.lit(False))))
    return out


def violation_counts(df: DataFrame, table: str, columns: list[ColumnDef]) -> DataFrame:
    """One row per rule: ``(table_name, column_name, rule, violations)``, zero counts
    included. All rules of a table are counted in a single aggregate pass."""
    rules = rules_for(df, columns)
    counts = df.agg(*[F.count_if(r.breaks).alias(f"r{i}") for i, r in enumerate(rules)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(r.column).alias("column_name"),
                    F.lit(r.rule).alias("rule"),
                    F.col(f"r{i}").alias("violations"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(stacked)


def broken_rules(df: DataFrame, columns: list[ColumnDef]) -> Column:
    """Array of ``column:rule`` names a row breaks (empty when it conforms)."""
    rules = rules_for(df, columns)
    names = [F.when(r.breaks, F.lit(f"{r.column}:{r.rule}")) for r in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def split_conforming(df: DataFrame, columns: list[ColumnDef]) -> tuple[DataFrame, DataFrame]:
    """``(conforming, quarantine)``: conforming rows cast to the declared types and
    the other rows unchanged with a ``broken_rules`` array. Both come from the same
    per-row check, so together they are the input as a bag."""
    flagged = df.withColumn("broken_rules", broken_rules(df, columns))
    good = flagged.filter(F.size("broken_rules") == 0).select(
        *[F.col(c.name).cast(c.type).alias(c.name) for c in columns]
    )
    bad = flagged.filter(F.size("broken_rules") > 0)
    return good, bad
