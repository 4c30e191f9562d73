"""Size-checked broadcast.

A side is broadcast only after counting it against a bound; beyond the bound
the plain frame is returned and Spark plans a shuffle join instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Persist ``df``, count it, and hint a broadcast only if it has at most ``max_rows`` rows."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def checked_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Persist ``df`` and report whether it has at most ``max_rows`` rows."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return df, df.limit(max_rows + 1).count() <= max_rows


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small lookup to the driver, refusing one larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows
