"""Declared schemas of the raw inputs and a reader that applies them.

Raw tables are read with an explicit schema so that a file with an extra,
missing or retyped column fails at scan time instead of silently changing a
result. Text dates stay text here; they are parsed by the validation step,
which needs the original text to report bad values.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from walletlens.sources.files import has_broken_lines, read_csv_table

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("number_of_transactions", T.LongType()),
        T.StructField("category_code", T.IntegerType()),
        T.StructField("payment_code", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("membership_type", T.StringType()),
        T.StructField("credit_card_open_date", T.StringType()),
        T.StructField("credit_card_closed_date", T.StringType()),
        T.StructField("credit_card_limit", T.DoubleType()),
        T.StructField("credit_card_apr", T.DoubleType()),
    ]
)

CATEGORY_CODES = T.StructType(
    [
        T.StructField("category_code", T.IntegerType()),
        T.StructField("category", T.StringType()),
    ]
)

PAYMENT_CODES = T.StructType(
    [
        T.StructField("payment_code", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

SEGMENT_PLAYBOOK = T.StructType(
    [
        T.StructField("segment_name", T.StringType()),
        T.StructField("strategy_objective", T.StringType()),
        T.StructField("segment_story", T.StringType()),
        T.StructField("recommended_offer", T.StringType()),
    ]
)

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "customers": CUSTOMERS,
    "category_codes": CATEGORY_CODES,
    "payment_codes": PAYMENT_CODES,
    "segment_playbook": SEGMENT_PLAYBOOK,
    "new_transactions": TRANSACTIONS,
    "new_customers": CUSTOMERS,
}


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table stored as ``<base_dir>/<name>.<fmt>`` with its declared schema."""
    schema = SCHEMAS[name]
    path = os.path.join(base_dir, f"{name}.{fmt}")
    if fmt == "csv":
        return read_csv_table(spark, path, schema, has_broken_lines(spark, path))
    return spark.read.schema(schema).format(fmt).load(path)


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of a run."""

    transactions: DataFrame
    customers: DataFrame
    category_codes: DataFrame
    payment_codes: DataFrame
    segment_playbook: DataFrame | None = None


def read_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> RawTables:
    """Read the raw tables of one data folder; the playbook is optional."""
    try:
        playbook = read_table(spark, base_dir, "segment_playbook", fmt)
    except AnalysisException:
        playbook = None
    return RawTables(
        transactions=read_table(spark, base_dir, "transactions", fmt),
        customers=read_table(spark, base_dir, "customers", fmt),
        category_codes=read_table(spark, base_dir, "category_codes", fmt),
        payment_codes=read_table(spark, base_dir, "payment_codes", fmt),
        segment_playbook=playbook,
    )


def read_later_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> RawTables:
    """Raw tables of the cardholders who joined after the models were fitted."""
    return RawTables(
        transactions=read_table(spark, base_dir, "new_transactions", fmt),
        customers=read_table(spark, base_dir, "new_customers", fmt),
        category_codes=read_table(spark, base_dir, "category_codes", fmt),
        payment_codes=read_table(spark, base_dir, "payment_codes", fmt),
    )
