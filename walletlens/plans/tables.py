"""Result tables of one job run: written once, counted on the way, read back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlens.sources import files


@dataclass(frozen=True)
class SavedTable:
    """A written table: where it lies, its schema before it became text, and what was counted while it was written."""

    path: str
    schema: T.StructType | None
    counts: dict[str, int]


class TableWriter:
    """Writes tables of one job run under one version token and reads them back."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.version = files.new_version_token()
        self.saved: dict[str, SavedTable] = {}

    def put(self, name: str, df: DataFrame, **counts: Column) -> DataFrame:
        """Write ``df``, counting its rows and the rows that meet each condition in ``counts`` on the way."""
        schema, seen = df.schema, Observation()
        measures = [F.count_if(condition).alias(measure) for measure, condition in counts.items()]
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"), *measures)
        path = files.write_table(csv_ready(df) if self.fmt == "csv" else df, self.root, name, self.fmt, self.version)
        self.saved[name] = SavedTable(path, schema, seen.get)
        return self.read(name)

    def put_json(self, name: str, df: DataFrame) -> None:
        """Write a one-row frame as a single JSON object."""
        self.saved[name] = SavedTable(files.write_json_record(df, self.root, name, self.version), None, {"rows": 1})

    def read(self, name: str) -> DataFrame:
        table = self.saved[name]
        if self.fmt == "csv":
            return from_csv(files.read_csv_table(self.spark, table.path, csv_schema(table.schema)), table.schema)
        return self.spark.read.format(self.fmt).load(table.path)

    def counts(self, names: list[str] | None = None) -> DataFrame:
        """(table_name, rows) of the written tables."""
        rows = [(name, self.saved[name].counts["rows"]) for name in names or list(self.saved)]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")


def csv_ready(df: DataFrame) -> DataFrame:
    """CSV holds flat text: array columns are joined with '|'."""
    return df.select(
        *[
            F.array_join(F.col(f.name), "|").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.dataType.typeName() == "array" else f.dataType) for f in schema.fields]
    )


def from_csv(df: DataFrame, schema) -> DataFrame:
    return df.select(
        *[
            F.split(F.col(f.name), r"\|").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in schema.fields
        ]
    )
