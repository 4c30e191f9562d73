"""Exact quantiles against NumPy, over ties, nulls and uneven groups."""

import numpy as np
import pytest

from walletlens.operators.ranking import group_quantiles

PROBS = [0.0, 0.005, 0.25, 0.33, 0.5, 0.995, 1.0]


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(4)
    groups = {"even": rng.normal(size=5000), "ties": np.repeat([1.0, 2.0], [4000, 30]), "one": np.array([7.0]), "few": rng.normal(size=334), None: rng.integers(0, 9, 300) / 4}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("even", None), ("empty", None)]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r["g"], r["prob"]): r["value"] for r in group_quantiles(frame, ["g"], "v", PROBS, accuracy).collect()}
    assert got == {(g, p): pytest.approx(np.quantile(v, p), rel=1e-12) for g, v in groups.items() for p in PROBS}
    assert group_quantiles(frame.limit(0), ["g"], "v", PROBS).count() == 0
