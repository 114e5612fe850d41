"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("flight_samples", "utilization", "interruptions", "prediction_requests")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.5g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, sql_rows, columns=None):
    """Equal as multisets, floats compared to a relative 1e-9."""
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} Spark rows vs {len(sql_rows)} SQL rows"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(sql_rows, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)))]
    assert not bad, f"{len(bad)} rows differ; columns {columns}; first: {bad[:3]}"
