"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["consumer_kpis", "campaign_events", "kpi_lines", "event_lines", "event_codes", "campaign_calendar", "campaign_offers"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they match)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, sql: str, folder: str) -> list[str]:
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    rel = duck(folder).sql(sql)
    duck_cols = rel.columns
    if [c.lower() for c in duck_cols] != [c.lower() for c in cols]:
        return [f"columns {cols} != {duck_cols}"]
    return diff(spark_rows, rel.fetchall())
