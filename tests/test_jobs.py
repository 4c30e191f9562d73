"""The wallet-share job writes whole tables, can be rerun, and exports to CSV
that reads back unchanged."""

import os
import tempfile

from builders import raw_tables
from test_edge_cases import CUSTOMERS, TRANSACTIONS
from walletlens.plans import jobs
from walletlens.sources import files


def _raw_folder(spark):
    folder = tempfile.mkdtemp(prefix="walletlens-raw-")
    tables = raw_tables(spark, TRANSACTIONS, CUSTOMERS)
    for name in ("transactions", "customers", "category_codes", "payment_codes"):
        getattr(tables, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_wallet_share_job_and_export(spark):
    raw = _raw_folder(spark)
    out = tempfile.mkdtemp(prefix="walletlens-out-")
    first = {r["table_name"]: r["rows"] for r in jobs.wallet_share_job(spark, raw, out, expected_customers=9).collect()}
    assert set(first) == set(jobs.WALLET_TABLES)
    assert first["customer_features"] == 9 and first["eligible_transactions"] == 14 and first["sow_monthly"] == 75
    again = {r["table_name"]: r["rows"] for r in jobs.wallet_share_job(spark, raw, out).collect()}
    assert again == first
    versions = [d for d in os.listdir(os.path.join(out, "sow_lifetime")) if d.startswith("v=")]
    assert len(versions) == 2
    assert files.read_latest(spark, out, "sow_lifetime").count() == first["sow_lifetime"]
    exported = jobs.export_results(spark, out, out + "-csv").collect()
    assert all(r["round_trip_equal"] and r["rows_written"] == r["rows_read_back"] for r in exported)


def test_row_count_guard(spark):
    raw = _raw_folder(spark)
    out = tempfile.mkdtemp(prefix="walletlens-out-")
    try:
        jobs.wallet_share_job(spark, raw, out, expected_customers=10)
    except RuntimeError as err:
        assert "10 rows" in str(err)
    else:
        raise AssertionError("a wrong expected size must stop the job")


def test_csv_delivery_is_parsed_in_parts_unless_records_span_lines(spark):
    raw, folder = _raw_folder(spark), tempfile.mkdtemp(prefix="walletlens-delivery-")
    for name in jobs.WALLET_INPUTS:
        spark.read.parquet(os.path.join(raw, f"{name}.parquet")).coalesce(1).write.options(**files.CSV_OPTIONS).csv(f"{folder}/{name}.csv")
    assert not files.has_broken_lines(spark, f"{folder}/transactions.csv")
    stages = {r["stage"]: r["rows"] for r in jobs.csv_delivery_job(spark, folder, tempfile.mkdtemp(prefix="walletlens-out-")).collect()}
    assert stages["raw"] == len(TRANSACTIONS) and stages["eligible"] == 14

    # Made up for the test: a line break and quotes inside a text.
    texts = spark.createDataFrame([("a", 'one\n"two", three'), ("b", "plain"), ("c", "")], "k string, v string")
    path = files.write_csv_table(texts, folder, "texts")
    assert files.has_broken_lines(spark, path)
    assert files.read_csv_table(spark, path, texts.schema).exceptAll(texts).isEmpty()
    plain = files.write_csv_table(texts.where("k != 'a'"), folder, "plain")
    back = files.read_csv_table(spark, plain, texts.schema, files.has_broken_lines(spark, plain))
    assert sorted(map(tuple, back.collect())) == [("b", "plain"), ("c", "")]
