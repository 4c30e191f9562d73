"""Result-table sinks with whole-table replacement.

Every write goes to a fresh version folder ``<root>/<name>/v=<token>``; Spark's
commit protocol marks a finished folder with ``_SUCCESS``. Readers take the
newest finished version, so a run stopped part way leaves each table either
fully old or fully new, and rerunning never needs to delete anything.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v="

# Header CSV that keeps text exactly: no trimming, quotes doubled, line breaks
# inside quotes, dates as yyyy-MM-dd, timestamps to the microsecond with offset.
CSV_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def new_version_token() -> str:
    """A sortable, unique version name: UTC time first, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/{_VERSION_PREFIX}{version}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def latest_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest finished version of a table, or None."""
    fs, hpath, jvm = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(hpath):
        return None
    finished = []
    for status in fs.listStatus(hpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(_VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                finished.append(child.toString())
    return max(finished) if finished else None


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet", version: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; return its path."""
    path = table_path(root, name, version or new_version_token())
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_csv_table(df: DataFrame, root: str, name: str, version: str | None = None) -> str:
    """Header CSV, nulls as empty fields, dates as yyyy-MM-dd."""
    return write_table(df, root, name, fmt="csv", version=version)


# Quoted empty fields are read through this marker so that an empty text
# ("") stays distinct from a null (an empty, unquoted field).
_EMPTY_MARK = "\u001e"


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether some line of a CSV folder ends inside quotes, so that its record goes on in the next line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.option("lineSep", "\n").text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, broken_lines: bool = True) -> DataFrame:
    """Read a header CSV folder written by :func:`write_csv_table` with its schema.

    Many tasks can share a large file only if no record has ``broken_lines``.
    """
    options = CSV_OPTIONS | {"multiLine": str(broken_lines).lower(), "emptyValue": _EMPTY_MARK}
    raw = spark.read.schema(schema).options(**options).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_json_record(df: DataFrame, root: str, name: str, version: str | None = None) -> str:
    """Write a one-row frame as a single JSON object."""
    path = table_path(root, name, version or new_version_token())
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read the newest finished version of a table."""
    path = latest_version_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no finished version of table {name!r} under {root!r}")
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading a CSV table needs its schema")
        return read_csv_table(spark, path, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)
