"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    return ("v", v)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches(df, tables_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        ordered_got = [tuple(_norm(x) for x in r) for r in got]
        ordered_want = [tuple(_norm(x) for x in r) for r in expected]
        assert len(ordered_got) == len(ordered_want)
        assert all(same_row(a, b) for a, b in zip(ordered_got, ordered_want))
    g, e = normalize(got), normalize(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert same_row(a, b), (a, b)
    return len(got)


def same_value(a, b) -> bool:
    """Equal, with numbers compared to within 1e-6 (sums may differ in the last bits)."""
    if a[0] == b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1.01e-6)
    if a[0] == b[0] == "seq":
        return len(a[1]) == len(b[1]) and all(same_value(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def same_row(a, b) -> bool:
    return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
