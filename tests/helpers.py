"""Comparison of Spark job results with result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every Parquet table of `folder` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}") if math.isfinite(v) else v))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, duck_rows, columns, rel=1e-9) -> list[str]:
    """Multiset comparison; returns a list of differences (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            diff = {c: (x, y) for c, x, y in zip(columns, a, b) if not _close(x, y, rel)}
            problems.append(f"row differs: {diff}")
            if len(problems) > 5:
                break
    return problems


def check_against_sql(spark, job, sql: str, folder: str, rel=1e-9) -> list[str]:
    df = job(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    con = duck_views(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck = res.fetchall()
    problems = []
    if names != df.columns:
        problems.append(f"columns {df.columns} != {names}")
    return problems + compare_rows(rows, duck, df.columns, rel)
