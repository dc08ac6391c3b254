"""Compare a Spark job with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def compare(spark_df, con, sql, columns=None):
    """Return a list of mismatch descriptions (empty when equal)."""
    columns = columns or spark_df.columns
    s = rows_of_spark(spark_df, columns)
    d = rows_of_duck(con, sql, columns)
    problems = []
    if len(s) != len(d):
        problems.append(f"row count spark={len(s)} duckdb={len(d)}")
    for i, (x, y) in enumerate(zip(s, d)):
        if not all(close(a, b) for a, b in zip(x, y)):
            problems.append(f"row {i}: spark={x} duckdb={y}")
            if len(problems) > 5:
                break
    return problems
