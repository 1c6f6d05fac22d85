"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 2}e}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3e}") if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same(df, base: str, sql: str) -> None:
    cols, expected = duck(base, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v, 12) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, 12) for v in r) for r in expected]
    if Counter(got) == Counter(want):
        return
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if len(g) == len(w) and all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, w)):
        return
    missing = list((Counter(want) - Counter(got)).items())[:5]
    extra = list((Counter(got) - Counter(want)).items())[:5]
    raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")
