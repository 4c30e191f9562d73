"""Helpers that compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("transactions", "customers", "category_codes", "payment_codes", "segment_playbook")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01")) if value == value.quantize(Decimal("0.01")) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def rows_of_spark(df, columns, digits: int):
    return [tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql: str, digits: int):
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(_norm(v, digits) for v in row) for row in result.fetchall()]


def _close(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: list, extra: list) -> tuple[list, list]:
    """Drop (missing, extra) pairs that differ only by float rounding."""
    left = []
    pool = list(extra)
    for row in missing:
        match = next((i for i, other in enumerate(pool) if _close(row, other)), None)
        if match is None:
            left.append(row)
        else:
            pool.pop(match)
    return left, pool


def compare(spark_df, con, sql: str, digits: int = 9) -> list[str]:
    """Differences between a Spark frame and reference SQL; empty when they agree."""
    ref_columns, ref_rows = rows_of_duckdb(con, sql, digits)
    problems = []
    if list(spark_df.columns) != ref_columns:
        problems.append(f"columns differ: spark={spark_df.columns} reference={ref_columns}")
        common = [c for c in ref_columns if c in spark_df.columns]
        idx = [ref_columns.index(c) for c in common]
        ref_rows = [tuple(r[i] for i in idx) for r in ref_rows]
    else:
        common = ref_columns
    got = Counter(rows_of_spark(spark_df, common, digits))
    want = Counter(ref_rows)
    if got != want:
        missing, extra = _pair_close(list((want - got).elements()), list((got - want).elements()))
        if not missing and not extra:
            return problems
        missing, extra = missing[:5], extra[:5]
        problems.append(
            f"rows differ: spark={sum(got.values())} reference={sum(want.values())}; "
            f"missing {missing}; unexpected {extra}"
        )
    return problems
