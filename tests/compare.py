"""Order-insensitive comparison of query results, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("shop_customers", "shop_orders", "shop_order_items", "customer_docs", "export_lines",
          "wh_customers", "wh_orders", "wh_order_items", "sender_batches", "sender_docs",
          "shop_payments", "shop_returns")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """Plain Python values: Rows and dicts become tuples, lists tuples, NaN a marker."""
    if v is None:
        return None
    if hasattr(v, "asDict") and hasattr(v, "__fields__"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    if isinstance(v, float):
        return ("f", round(v, 3))
    if v is None:
        return ("0",)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = sorted((norm(r) for r in actual), key=_key)
    e = sorted((norm(r) for r in expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[0][0]} != {bad[0][1]}"


def assert_matches_sql(df, folder: str, sql: str, label: str = "") -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, f"{label}: columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, label)
