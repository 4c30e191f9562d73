"""Hand-worked wallet-share results on a ten-customer fixture covering clipped
windows, the midpoint day, spend after closing, negative totals and shares,
inclusive window ends, a card opened after the study and a zero total."""

import pytest

from builders import customer, raw_tables, transaction
from walletlens.plans.run import WalletShareRun

T = transaction
TRANSACTIONS = [
    T(1, 1, "01-01-2024", "Sale", 100, 2, 3),
    T(2, 1, "31-12-2024", "Sale", 300, 3, 4),
    T(3, 2, "1-7-2024", "Sale", 50, 1, 1),
    T(4, 2, "02-07-2024", "Sale", 150, 1, 3),
    T(5, 3, "01-03-2025", "Sale", 999, 1, 3),
    T(6, 4, "01-07-2024", "Sale", 80, 1, 3),
    T(7, 5, "01-03-2024", "Sale", 40, 1, 2),
    T(8, 5, "05-03-2024", "Return", 100, None, 2),
    T(9, 6, "01-02-2024", "Sale", 200, 4, 5),
    T(10, 6, "10-02-2024", "Return", 50, 7, 3),
    T(11, 7, "01-09-2024", "Sale", 200, 1, 3),
    T(12, 7, "09-09-2024", "Return", 100, None, 1),
    T(13, 8, "30-07-2024", "Sale", 60, 1, 3),
    T(14, 8, "02-08-2024", "Sale", 40, 1, 3),
    T(15, 9, "05-05-2024", "Sale", 10, 1, 4),
    T(16, 10, "01-04-2024", "Sale", 70, 1, 3),
    T(17, 10, "02-04-2024", "Return", 70, None, 3),
]
CUSTOMERS = [
    customer(1, "2023-01-01"),
    customer(2, "2024-01-01"),
    customer(3, None),
    customer(4, "2024-06-01", "2024-06-30"),
    customer(5, "2024-01-01"),
    customer(6, "2024-01-01"),
    customer(7, "2024-01-01"),
    customer(8, "2024-07-30", "2024-08-02"),
    customer(9, "2025-02-01"),
    customer(10, "2024-01-01", "2025-06-30"),
]

# customer: window days, tenure, recency, frequency, total, focal, sow, h1, h2, trend, population
EXPECTED = {
    1: (366, 730, 0, 5, 400, 100, 0.25, 1.0, 0.0, "Declining", "Measurable-SoW"),
    2: (366, 365, 182, 2, 200, 150, 0.75, 0.0, 1.0, "Improving", "Measurable-SoW"),
    4: (30, 29, 29, 0, 0, 0, None, None, None, "Undetermined", "Dormant"),
    5: (366, 365, 301, 1, -60, 0, None, None, None, "Undetermined", "Return-Heavy/Anomalous"),
    6: (366, 365, 325, 4, 150, -50, -1 / 3, -1 / 3, None, "Undetermined", "Measurable-SoW"),
    7: (366, 365, 113, 1, 100, 200, 2.0, None, 2.0, "Undetermined", "Measurable-SoW"),
    8: (4, 3, 151, 2, 100, 100, 1.0, 1.0, 1.0, "Stable", "Measurable-SoW"),
    9: (0, -32, -32, 0, 0, 0, None, None, None, "Undetermined", "Dormant"),
    10: (366, 365, 273, 1, 0, 0, None, None, None, "Undetermined", "Return-Heavy/Anomalous"),
}


@pytest.fixture(scope="module")
def run(spark):
    return WalletShareRun(spark, raw_tables(spark, TRANSACTIONS, CUSTOMERS))


def test_stage_sizes(run):
    bounds = run.bounds
    assert str(bounds.start) == "2024-01-01" and str(bounds.end) == "2024-12-31"
    counts = run.join_drop_counts().first()
    assert counts["raw_rows"] == 17
    assert counts["joined_rows"] == 16
    assert counts["eligible_rows"] == 14
    assert counts["dropped_customers"] == 1
    assert run.month_panel.count() == 75


def test_customer_results(run):
    from walletlens.operators.features import route_population

    life = {r["customer_id"]: r for r in run.sow_lifetime.collect()}
    half = {r["customer_id"]: r for r in run.sow_half_window.collect()}
    feats = {r["customer_id"]: r for r in run.features.collect()}
    pops = {r["customer_id"]: r["segment_population"] for r in route_population(run.features).collect()}
    assert set(feats) == set(EXPECTED)
    for cid, (days, tenure, recency, freq, total, focal, sow, h1, h2, trend, pop) in EXPECTED.items():
        f = feats[cid]
        assert life[cid]["observed_active_window_days"] == days, cid
        assert f["tenure_days"] == tenure, cid
        assert f["recency_days"] == recency, cid
        assert f["frequency"] == freq, cid
        assert float(life[cid]["lifetime_total_spend"]) == total, cid
        assert float(life[cid]["lifetime_abc_spend"]) == focal, cid
        assert f["trend_status"] == trend, cid
        assert pops[cid] == pop, cid
        for got, want in ((life[cid]["sow_lifetime"], sow), (half[cid]["sow_h1"], h1), (half[cid]["sow_h2"], h2)):
            assert (got is None) == (want is None), cid
            if want is not None:
                assert got == pytest.approx(want), cid


def test_midpoint_is_noon_on_an_odd_span(run):
    half = {r["customer_id"]: r for r in run.sow_half_window.collect()}
    assert half[2]["active_window_midpoint"].isoformat() == "2024-07-01T12:00:00"
    assert half[9]["active_window_midpoint"] is None


def test_grains_reconcile(run):
    from pyspark.sql import functions as F

    life = run.sow_lifetime.select("customer_id", "lifetime_total_spend")
    months = run.sow_monthly.groupBy("customer_id").agg(F.sum("monthly_total_spend").alias("m"))
    quarters = run.sow_quarterly.groupBy("customer_id").agg(F.sum("quarterly_total_spend").alias("q"))
    joined = life.join(months, "customer_id", "left").join(quarters, "customer_id", "left").collect()
    for r in joined:
        assert (r["m"] or 0) == r["lifetime_total_spend"]
        assert (r["q"] or 0) == r["lifetime_total_spend"]


def test_hot_customer_split_gives_the_same_match(spark):
    from walletlens.config import WalletConfig

    plain = WalletShareRun(spark, raw_tables(spark, TRANSACTIONS, CUSTOMERS), WalletConfig(hot_key_share=1.0))
    split = WalletShareRun(spark, raw_tables(spark, TRANSACTIONS, CUSTOMERS), WalletConfig(hot_key_share=0.1))
    assert plain.hot_customers == [] and sorted(split.hot_customers) == [1, 2, 5, 6, 7, 8, 10]
    a, b = plain.enriched, split.enriched
    assert a.count() == 16 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
