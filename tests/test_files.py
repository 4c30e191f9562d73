"""Result tables replace whole versions, and CSV export reads back exactly."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from walletlens.plans.tables import csv_ready, csv_schema, from_csv
from walletlens.sources import files


def test_csv_round_trip_keeps_every_value(spark):
    rows = [
        ("a", " padded ", "", Decimal("1.10"), 0.1 + 0.2, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 1, 2, 3, 456789), ["x", "y"]),
        (None, None, None, None, None, None, None, ["z"]),
    ]
    schema = "k string, t string, e string, d decimal(28,2), f double, day date, at timestamp, r array<string>"
    df = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="walletlens-csv-")
    path = files.write_csv_table(csv_ready(df), root, "t")
    back = from_csv(files.read_csv_table(spark, path, csv_schema(df.schema)), df.schema)
    assert back.count() == 2
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_newest_finished_version_wins(spark):
    root = tempfile.mkdtemp(prefix="walletlens-versions-")
    files.write_table(spark.createDataFrame([(1,)], "x int"), root, "t", version="0001")
    files.write_table(spark.createDataFrame([(2,)], "x int"), root, "t", version="0002")
    os.makedirs(os.path.join(root, "t", "v=0003"))  # an unfinished write: no _SUCCESS marker
    assert files.read_latest(spark, root, "t").first()["x"] == 2


def test_raw_tables_read_from_header_csv(spark):
    from walletlens.sources.tables import read_raw_tables

    folder = tempfile.mkdtemp(prefix="walletlens-rawcsv-")
    # A made-up two-row feed in CSV form.
    with open(os.path.join(folder, "transactions.csv"), "w") as fh:
        fh.write("transaction_id,customer_id,transaction_date,transaction_type,transaction_amount,number_of_transactions,category_code,payment_code,loaded_at\n")
        fh.write("TX1,1,01-02-2024,Sale,10.50,1,1,3,2024-02-01T10:00:00.000000Z\n")
        fh.write("TX2,1,02-02-2024,Return,2.25,,1,3,2024-02-02T10:00:00.000000Z\n")
    with open(os.path.join(folder, "customers.csv"), "w") as fh:
        fh.write("customer_id,age,gender,membership_type,credit_card_open_date,credit_card_closed_date,credit_card_limit,credit_card_apr\n")
        fh.write("1,40,Female,Prime,2024-01-01,,100000,30\n")
    with open(os.path.join(folder, "category_codes.csv"), "w") as fh:
        fh.write("category_code,category\n1,Grocery\n")
    with open(os.path.join(folder, "payment_codes.csv"), "w") as fh:
        fh.write("payment_code,payment_method\n3,ABC Bank Credit Card\n")
    tables = read_raw_tables(spark, folder, fmt="csv")
    assert tables.segment_playbook is None
    rows = tables.transactions.orderBy("transaction_id").collect()
    assert rows[0]["transaction_amount"] == Decimal("10.50") and rows[1]["number_of_transactions"] is None
    from walletlens.plans.run import WalletShareRun

    lifetime = WalletShareRun(spark, tables).sow_lifetime.first()
    assert lifetime["lifetime_total_spend"] == Decimal("8.25") and lifetime["sow_lifetime"] == 1.0


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark):
    texts = ["a\nb", 'say "x"', "back\\slash", 'end\\"', "a,b", "", None, '"', "x\n\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = files.write_csv_table(df, tempfile.mkdtemp(), "texts")
    back = files.read_csv_table(spark, path, df.schema)
    assert {tuple(r) for r in back.collect()} == set(enumerate(texts))
