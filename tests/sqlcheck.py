"""Compare a Spark result with an SQL statement of the same result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "startup_log", "event_log", "order_info", "order_detail", "user_info",
    "change_entries", "shop_changes", "student", "base_province",
]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return ("v", v)


def _sort_key(row):
    return tuple((k, "" if x is None else repr(x)) for k, x in row)


def same(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "f" and b[0] == "v" or a[0] == "v" and b[0] == "f":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(same(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel=1e-9):
    """Row sets must be equal (order-insensitive); doubles compare with a relative tolerance."""
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(same(x, y, rel) for x, y in zip(g, e)), f"\nspark:  {g}\nduckdb: {e}"
