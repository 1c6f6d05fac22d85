"""Brute-force replay of an order statement log, one statement at a time, in
plain Python: the baseline the Spark change-feed jobs are tested against."""

from __future__ import annotations

from collections import Counter


def replay(statements: list[dict]):
    """Returns (changes, tables) where ``tables[v]`` is the table after version v
    as a list of [order_id, customer, amount, status]."""
    by_version: dict[int, list[dict]] = {}
    for s in statements:
        by_version.setdefault(s["version"], []).append(s)
    table: list[list] = []
    changes: list[tuple] = []
    tables: dict[int, list[list]] = {}
    for v in sorted(by_version):
        stmts = sorted(by_version[v], key=lambda s: s["stmt_id"])
        kind = stmts[0]["kind"]
        ts = stmts[0]["committed_at"]
        if kind == "INSERT":
            for s in stmts:
                row = [s["order_id"], s["customer"], s["amount"], s["status"]]
                table.append(row)
                changes.append((*row, "insert", v, ts))
        elif kind == "UPDATE":
            targets = {}
            for s in stmts:
                if s["order_id"] is not None:
                    targets[s["order_id"]] = s  # larger stmt_id wins
            new_table = []
            for row in table:
                t = targets.get(row[0])
                if t is None:
                    new_table.append(row)
                    continue
                post = [row[0], row[1], t["amount"] if t["amount"] is not None else row[2], t["status"] if t["status"] is not None else row[3]]
                changes.append((*row, "update_preimage", v, ts))
                changes.append((*post, "update_postimage", v, ts))
                new_table.append(post)
            table = new_table
        elif kind == "DELETE":
            ids = {s["order_id"] for s in stmts if s["order_id"] is not None}
            keep = []
            for row in table:
                if row[0] in ids:
                    changes.append((*row, "delete", v, ts))
                else:
                    keep.append(row)
            table = keep
        tables[v] = [list(r) for r in table]
    return changes, tables


def table_at(tables: dict[int, list[list]], v: int) -> list[list]:
    known = [k for k in tables if k <= v]
    return tables[max(known)] if known else []


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
