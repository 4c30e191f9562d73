"""Plan shape: no row-at-a-time Python UDFs, no window over a whole table in one
task, and column pruning that reaches the Parquet scan."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from builders import customer, raw_tables, transaction
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.operators import evaluation as ev
from walletlens.operators import quality, wallet
from walletlens.operators.prepare import StudyBounds, hot_keys, match_cardholders
from walletlens.plans import queries
from walletlens.plans.run import WalletShareRun
from walletlens.sources.tables import SCHEMAS, read_raw_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed with only expression and order lists, i.e. without a partition list."""
    found = []
    for line in plan.splitlines():
        text = line.strip(" +-:")
        if text.startswith("Window [") and text.count("], [") < 2:
            found.append(text)
    return found


@pytest.mark.parametrize(
    "name",
    ["valid_transactions", "quarantine_transactions", "sow_lifetime", "sow_half_window", "sow_monthly", "customer_features"],
)
def test_core_plans_stay_in_the_jvm_and_partitioned(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = plan_of(getattr(queries, name)(spark, data_dir))
    assert "BatchEvalPython" not in plan
    assert not unpartitioned_windows(plan)


def test_ranking_windows_are_partitioned(spark):
    df = spark.range(2000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 2).cast("int").alias("label"), (F.col("id") % 13 / 13.0).alias("score")
    )
    plan = plan_of(ev.score_deciles(df))
    assert "Window" in plan
    # The only whole-table window is the running offset over the per-range
    # size table, which has one row per range (a bound set by the caller).
    for window in unpartitioned_windows(plan):
        assert re.search(r"\], \[_range#\d+ ASC NULLS FIRST\]$", window.rstrip()), window


def test_scan_reads_only_needed_columns(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = plan_of(queries.check_positive_amount(spark, data_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<transaction_id:string,transaction_amount:decimal(18,2)>"


def test_validation_shuffles_raw_rows_once(spark):
    tables = read_raw_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    keys = [quality.lookup_keys(t, c, 100) for t, c in ((tables.category_codes, "category_code"), (tables.payment_codes, "payment_code"))]
    checked = quality.with_validity(quality.transactions_by_id(tables.transactions), *keys)
    plan = plan_of(quality.valid_transactions(checked, WalletConfig()))
    assert plan.count("FileScan parquet [transaction_id") == 1
    # One exchange by id; the lookups travel as broadcasts. No sort: every aggregate buffer has a fixed width.
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", plan)) == 1
    assert "SortAggregate" not in plan and "Window" not in plan


def matched_rows(spark, amounts):
    """Focal-card grocery rows of one cardholder, made up for the test."""
    day, opened = dt.date(2024, 3, 1), dt.date(2020, 1, 1)
    rows = [(1, day, Decimal(a), 1, "Grocery", "ABC Bank Credit Card", True, opened, None) for a in amounts]
    return spark.createDataFrame(
        rows,
        "customer_id long, transaction_date date, net_amount decimal(18,2), txn_count long, category string, "
        "payment_method string, is_focal boolean, credit_card_open_date date, credit_card_closed_date date",
    )


def test_spend_travels_as_plain_numbers_and_stays_exact(spark):
    amounts = ["9999999999999999.99", "9999999999999999.99", "-0.05", "-12.34", "0.07"]
    rows = matched_rows(spark, amounts)
    bounds = StudyBounds(dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    activity = wallet.customer_activity(rows, bounds, ["ABC Bank Credit Card"], WalletConfig())
    # A sum of long decimals would carry an "isEmpty" flag beside it through the shuffle.
    assert "isEmpty#" not in plan_of(activity)
    row = activity.first()
    expected = sum(map(Decimal, amounts))
    assert [row[c] for c in ("total", "abc", "h1_total", "grocery_spend")] == [expected] * 4
    assert row["h2_total"] == row["other_spend"] == 0


def test_monthly_spend_travels_as_plain_numbers(spark):
    monthly = wallet.monthly_spend(matched_rows(spark, ["10.25", "-0.50"]))
    assert "isEmpty#" not in plan_of(monthly)
    assert tuple(monthly.first()) == (1, dt.date(2024, 3, 1), Decimal("9.75"), Decimal("9.75"))


def test_hot_keys_are_those_with_their_share_of_the_rows(spark):
    # Key -5 has exactly 1% of the 10,000 rows with a key, key 3 has 5%, key 8 one row too few.
    key = F.expr("CASE WHEN id < 100 THEN -5 WHEN id < 600 THEN 3 WHEN id < 699 THEN 8 WHEN id < 10000 THEN id END")
    assert sorted(hot_keys(spark.range(12_000).select(key.alias("k")), "k", 0.01)) == [-5, 3]
    assert hot_keys(spark.range(0).select(F.col("id").alias("k")), "k", 0.01) == []


def test_customers_are_dealt_by_id_before_they_are_compared(spark):
    customers = spark.createDataFrame([customer(1, "2020-01-01"), customer(2, "2021-5-1")], SCHEMAS["customers"])
    plan = plan_of(quality.customer_status(customers))
    # The only exchange lies below every aggregate, so no task has to hold all rows it reads.
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") > plan.rindex("Aggregate")


def test_transactions_are_dealt_by_id_before_they_are_grouped(spark):
    rows = [transaction(i, 1, "01-02-2024", "Sale", 10, 1, 3) for i in range(3)]
    plan = plan_of(quality.transactions_by_id(raw_tables(spark, rows, []).transactions))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") > plan.rindex("Aggregate")


def test_features_keep_only_the_spend_of_matched_rows(spark):
    rows = [transaction(i, 1, f"{i + 1:02d}-02-2024", "Sale", 10, 1, 3) for i in range(3)]
    run = WalletShareRun(spark, raw_tables(spark, [*rows, rows[0]], [customer(1, "2024-01-01")]))
    assert [(r["monetary"], r["n_active_rows"]) for r in run.features.collect()] == [(Decimal(30), 3)]
    assert "checked" not in vars(run) and "enriched_full" not in vars(run)
    assert not {"transaction_id", "loaded_at", "transaction_amount"} & set(run.spend_rows.columns)


def test_rows_of_hot_customers_are_matched_without_reading_all_rows_again(spark):
    rows = spark.range(1000).selectExpr("id AS transaction_id", "if(id < 700, 1, id) AS customer_id", "current_date() AS transaction_date")
    cards = spark.range(900).selectExpr("id AS customer_id", "id AS card")
    matched = match_cardholders(rows, cards, [1])
    assert "Union" not in plan_of(matched)
    assert matched.columns == ["customer_id", "transaction_id", "transaction_date", "card"]
    assert matched.count() == 900 and matched.where("customer_id = card").distinct().count() == 900
