"""Column and row shaping: renames, casts, splits, recodes, unpivots, latest rows.

Every function returns one ``select`` or ``withColumns`` so that the projections
of a chain collapse into a single Project node.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)


def reorder_columns(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Move ``first`` to the front; the other columns keep their order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*[F.col(f"`{c}`") for c in [*first, *rest]])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace from both ends of every column name; inner spaces stay.
    Two names that become equal are an error rather than a silent overwrite."""
    new = [c.strip() for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"stripping column names makes duplicates: {new}")
    return df.toDF(*new)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Lenient casts: a value that does not convert becomes NULL."""
    return df.withColumns({n: F.col(f"`{n}`").try_cast(t) for n, t in types.items()})


def year_columns(df: DataFrame) -> list[str]:
    """Columns whose name is exactly four digits."""
    return [c for c in df.columns if len(c) == 4 and c.isdigit()]


def cast_year_columns(df: DataFrame, type_name: str = "int") -> DataFrame:
    """Cast every four-digit-named column to ``type_name``; text such as ``": "`` or
    ``"12 p"`` becomes NULL, surrounding spaces are ignored."""
    return cast_columns(df, {c: type_name for c in year_columns(df)})


def split_to_columns(df: DataFrame, source: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Split ``source`` on the literal ``sep`` into ``names`` (NULL past the end) and
    drop ``source``."""
    parts = F.split(F.col(f"`{source}`"), _regex_literal(sep))
    new = {n: F.get(parts, F.lit(i)) for i, n in enumerate(names)}
    return df.withColumns(new).drop(source)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def recode_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace known codes by their labels; unknown codes and NULL pass through."""
    expr = None
    for code, label in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c) if expr is not None else c


def unpivot_columns(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Wide to long: one row per input row and value column."""
    return df.unpivot(
        [F.col(f"`{c}`") for c in ids], [F.col(f"`{c}`") for c in values], name_col, value_col
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), ties by the next
    order column. An aggregate of ``max(struct)`` keeps the partial (map-side)
    aggregation, so a hot key never lands whole in one task."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order)], F.struct(*others).alias("row"))
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*keys, "_latest.row.*")
        .select(*df.columns)
    )


def sum_numeric_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other numeric column, keeping its name;
    text columns that are not keys drop out."""
    from pyspark.sql.types import NumericType

    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys]
    return df.groupBy(*keys).agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in numeric])


def first_row(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The first row by ``order`` (ascending, NULL first); no row for empty input."""
    return df.orderBy(*order).limit(1)
