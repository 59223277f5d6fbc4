"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", "nan" if math.isnan(v) else f"{v:.5g}"))
        else:
            out.append((type(v).__name__, repr(v)))
    return out


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return sorted((tuple(_plain(r[c]) for c in cols) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    got = [tuple(_plain(v) for v in row) for row in rel.select(*[f'"{c}"' for c in columns]).fetchall()]
    return sorted(got, key=_sort_key)


def assert_same(df, con, sql, digits=6):
    rel = 10.0 ** (-digits)
    left = rows_of_spark(df)
    right = rows_of_sql(con, sql, df.columns)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
