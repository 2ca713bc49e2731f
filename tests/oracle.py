"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` file of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (int, decimal.Decimal)):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(x, y, rel: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return abs(float(x) - float(y)) <= rel * max(1.0, abs(float(x)), abs(float(y)))
    if isinstance(x, dt.datetime) != isinstance(y, dt.datetime):
        return False
    return x == y


def compare_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"


def compare(spark_df, sql: str, folder: str, rel: float = 1e-9) -> None:
    """Assert that the Spark DataFrame and the SQL give the same rows with the same column names."""
    con = duckdb_views(folder)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = [tuple(r) for r in spark_df.collect()]
    compare_rows(got, want, rel)
