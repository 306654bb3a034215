"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tzinfo") and hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm_value(x) for x in r) for r in rel.fetchall()]


def _split(v):
    """(exact part, float part) of a value, recursively for nested tuples."""
    if isinstance(v, float):
        return ("<f>",), (v,)
    if isinstance(v, tuple):
        exact, floats = [], []
        for x in v:
            e, f = _split(x)
            exact.append(e)
            floats.extend(f)
        return tuple(exact), tuple(floats)
    return v, ()


def _sort_key(x):
    return tuple((y is None, str(type(y)), y if y is not None else 0) for y in x)


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6) for x, y in zip(a, b))


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    groups: dict = {}
    for side, rows in ((0, got), (1, expected)):
        for row in rows:
            exact, floats = _split(tuple(row))
            groups.setdefault(repr(exact), ([], []))[side].append(floats)
    for exact, (g, e) in groups.items():
        assert len(g) == len(e), (exact, len(g), len(e))
        g.sort()
        e.sort()
        for a, b in zip(g, e):
            assert _close(a, b), (exact, a, b)
