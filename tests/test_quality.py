"""Each planted input fault is reported by its check and quarantined with its reason."""

import pytest

from builders import customer, raw_tables, transaction
from walletlens.operators import quality
from walletlens.plans.run import WalletShareRun

T = transaction
GOOD = [T(1, 1, "01-02-2024", "Sale", 10, 1, 3), T(2, 1, "1-2-2025", "Return", 5, None, 1)]
CUSTOMERS = [customer(1, "2024-01-01", " "), customer(2, "2024-1-5")]


def reasons_of(spark, rows, customers=CUSTOMERS):
    run = WalletShareRun(spark, raw_tables(spark, rows, customers))
    return sorted((r["transaction_id"], tuple(r["reasons"])) for r in run.quarantine.collect()), run


@pytest.mark.parametrize(
    "row, reason",
    [
        (T(9, 1, "01-02-2024", "Sale", 0, 1, 3), "bad_amount"),
        (T(9, 1, "01-02-2024", "Sale", -1, 1, 3), "bad_amount"),
        (T(9, 1, "01-02-2024", "Sale", None, 1, 3), "bad_amount"),
        (T(9, 1, "01-02-2024", "Sale", 5, 1, 3, category=99), "unknown_category"),
        (T(9, 1, "01-02-2024", "Sale", 5, 1, 9), "unknown_payment"),
        (T(9, 1, "01-02-2024", "Sale", 5, None, 3), "missing_count"),
        (T(9, 1, "01-02-2024", "Refund", 5, 1, 3), "bad_type"),
        (T(9, 1, "31-02-2025", "Sale", 5, 1, 3), "bad_date"),
        (T(9, 1, "2024-05-17", "Sale", 5, 1, 3), "bad_date"),
        (T(9, 1, None, "Sale", 5, 1, 3), "bad_date"),
    ],
)
def test_planted_fault_is_quarantined(spark, row, reason):
    got, run = reasons_of(spark, GOOD + [row])
    assert got == [(row[0], (reason,))]
    assert run.valid.count() == 2


def test_conflicting_ids_and_exact_repeats(spark):
    repeat = GOOD[0]
    conflict = T(1, 1, "01-02-2024", "Sale", 11, 1, 3)
    got, run = reasons_of(spark, GOOD + [repeat, conflict])
    assert sorted(got) == sorted([(repeat[0], ("duplicate_id",))] * 3)
    ids = {r["transaction_id"]: (r["row_count"], r["distinct_rows"]) for r in quality.check_unique_ids(run.tables.transactions).collect()}
    assert ids == {repeat[0]: (3, 2)}
    # an exact repeat alone collapses into one valid row
    _, run2 = reasons_of(spark, GOOD + [repeat])
    assert run2.valid.count() == 2 and run2.quarantine.count() == 0


def test_customer_checks(spark):
    customers = CUSTOMERS + [
        customer(3, "2021-02-30"),
        customer(4, "2024-01-01", "14/03/2021"),
        customer(5, None),
        customer(6, "2024-01-01", limit=1.0),
        customer(6, "2024-01-01", limit=2.0),
        customer(7, "2024-01-01"),
        customer(7, "2024-01-01"),
    ]
    run = WalletShareRun(spark, raw_tables(spark, GOOD, customers))
    status = {r["customer_id"]: r["status"] for r in run.customer_status.collect()}
    assert status == {1: "clean", 2: "clean", 3: "quarantined", 4: "quarantined", 5: "dropped", 6: "quarantined", 7: "clean"}
    blank_close = [r for r in run.cardholders.collect() if r["customer_id"] == 1][0]
    assert blank_close["credit_card_closed_date"] is None
    keys = {(r["table_name"], r["key_value"]): (r["row_count"], r["distinct_rows"]) for r in quality.check_primary_key(
        run.tables.customers, run.tables.category_codes, run.tables.payment_codes).collect()}
    assert keys == {("customers", 6): (2, 2), ("customers", 7): (2, 1)}
    dates = {(r["column_name"], r["value"]) for r in quality.check_date_formats(run.tables.transactions, run.tables.customers).collect()}
    assert dates == {("credit_card_open_date", "2021-02-30"), ("credit_card_closed_date", "14/03/2021")}


def test_value_moved_between_columns_is_a_conflict(spark):
    pairs = [
        (T(7, 1, "01-02-2024", "Return", 5.0, None, 1), T(7, 1, "01-02-2024", "Return", None, 5, 1)),
        (T(8, 1, "01-02-2024", "Return", 5.0, 1, None, category=2), T(8, 1, "01-02-2024", "Return", 5.0, 1, 2, category=None)),
        (T(9, 1, "Sale", None, 5.0, 1, 1), T(9, 1, None, "Sale", 5.0, 1, 1)),
    ]
    got, _ = reasons_of(spark, GOOD + [row for pair in pairs for row in pair])
    assert len(got) == 6
    assert all("duplicate_id" in reasons for _, reasons in got)


def test_tables_are_compared_without_moving_their_rows(spark):
    from walletlens.operators import quality

    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string, c array<string>")

    one, moved, other = ("x", None, ["r"]), (None, "x", ["r"]), ("y", "z", None)
    cases = [
        ((one, one, other), (other, one, one), (3, 3, True)),
        ((one, one, other), (one, other, other), (3, 3, False)),
        ((one,), (moved,), (1, 1, False)),
        ((one, other), (one,), (2, 1, False)),
        ((), (), (0, 0, True)),
    ]
    for first, second, expected in cases:
        assert tuple(quality.compare_tables(table(*first), table(*second)).first()) == expected
    plan = quality.compare_tables(table(one), table(other))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
