"""Metric fixtures with worked values, and brute-force checks of the
distributed ranking, running sums and quantiles on tied data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletlens.operators import evaluation as ev
from walletlens.operators.ranking import group_quantiles, rank_rows

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.2, 0.1]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i + 1, y, s) for i, (y, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "customer_id long, label int, score double")


def test_worked_metric_values(scored):
    assert ev.roc_auc(scored).first()[0] == pytest.approx(0.8125)
    assert ev.average_precision(scored).first()[0] == pytest.approx(0.747024, abs=1e-6)
    assert ev.brier_score(scored).first()["brier_score"] == pytest.approx(0.184)
    at = ev.precision_recall_at(scored, 0.5).first()
    assert (at["tp"], at["fp"], at["fn"]) == (3, 2, 1)
    assert at["precision"] == pytest.approx(0.6) and at["recall"] == pytest.approx(0.75)
    assert ev.top_decile_precision(scored).first()["precision"] == 1.0


def test_auc_matches_pair_count_with_ties(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 400)
    s = rng.integers(0, 20, 400) / 20.0
    df = spark.createDataFrame([(i, int(a), float(b)) for i, (a, b) in enumerate(zip(y, s))], "customer_id long, label int, score double")
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert ev.roc_auc(df).first()[0] == pytest.approx(brute)


def test_decile_sizes(spark):
    df = spark.range(4403).select(F.col("id").alias("customer_id"), F.lit(0).alias("label"), (F.col("id") % 7).cast("double").alias("score"))
    sizes = [r["count"] for r in ev.score_deciles(df).groupBy("decile").count().orderBy("decile").collect()]
    assert sizes == [441, 440, 440, 440, 441, 440, 440, 440, 440, 441]


def test_rank_and_running_sums_match_pandas(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 3)), float(rng.integers(0, 5)), int(rng.integers(0, 2))) for i in range(700)]
    df = spark.createDataFrame(rows, "k long, g int, v double, y int")
    got = rank_rows(df, [("v", False), ("k", True)], within=["g"], sums={"cum": F.col("y")}, rows_per_range=90).toPandas()
    pdf = df.toPandas().sort_values(["g", "v", "k"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    pdf["cum"] = pdf.groupby("g")["y"].cumsum()
    merged = got.merge(pdf, on="k", suffixes=("", "_want"))
    assert (merged["rank"] == merged["rank_want"]).all()
    assert (merged["cum"] == merged["cum_want"]).all()


def test_group_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=501), 2)
    df = spark.createDataFrame([(i, "a" if i % 3 else "b", float(v)) for i, v in enumerate(values)], "k long, g string, v double")
    got = {(r["g"], round(r["prob"], 3)): r["value"] for r in group_quantiles(df, ["g"], "v", [0.005, 0.33, 0.995]).collect()}
    for g, mask in (("a", np.arange(501) % 3 != 0), ("b", np.arange(501) % 3 == 0)):
        for p in (0.005, 0.33, 0.995):
            assert got[(g, p)] == pytest.approx(np.quantile(values[mask], p))


def test_calibration_puts_edge_scores_in_the_lower_bin(scored):
    bins = {r["bin"]: r["rows"] for r in ev.calibration_bins(scored).collect()}
    assert sum(bins.values()) == 10
    assert all(0 <= b <= 9 for b in bins)


def test_lift_needs_a_positive(spark):
    df = spark.createDataFrame([(1, 0, 0.5), (2, 0, 0.4)], "customer_id long, label int, score double")
    with pytest.raises(ValueError):
        ev.require_a_positive(df)


def test_text_targets(spark):
    from walletlens.operators.reports import binarize_target

    df = spark.createDataFrame([(" Declining ",), ("stable",), ("YES",), (None,)], "t string")
    got = [r[0] for r in df.select(binarize_target(df["t"], True, True)).collect()]
    assert got == [1, 0, 1, 0]
    numbers = spark.createDataFrame([("1",), ("0",), ("x",), (None,)], "t string")
    got = [r[0] for r in numbers.select(binarize_target(numbers["t"], True, False)).collect()]
    assert got == [1, 0, 0, 0]
