"""Compare a Spark result with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_FILES = {
    "accounts": "accounts.parquet",
    "agents": "agents.parquet",
    "support_conversations": "support_conversations.parquet",
    "conversation_events": "conversation_events.parquet",
    "reply_targets": "reply_targets.parquet",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for view, file in RAW_FILES.items():
        path = os.path.join(folder, file)
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    return ("v", v)


def _sort_key(row):
    out = []
    for v in row:
        kind, *rest = _norm(v)
        if kind == "f":
            out.append((1, round(rest[0], 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(rest[0]) if rest else str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" or nb[0] == "f":
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return na == nb


def diff_rows(left: list[tuple], right: list[tuple], ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when they match."""
    if len(left) != len(right):
        problems = [f"row counts differ: {len(left)} != {len(right)}"]
    else:
        problems = []
    a = list(left) if ordered else sorted(left, key=_sort_key)
    b = list(right) if ordered else sorted(right, key=_sort_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
