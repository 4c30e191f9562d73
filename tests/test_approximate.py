"""Approximate queries stay within their stated error bounds of the exact values."""

import os

import numpy as np
import pytest

from walletlens.plans import queries


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_active_customers_within_five_percent(spark, data_dir):
    exact = {r["month_start"]: r["active_customers"] for r in queries.portfolio_sow_by_month(spark, data_dir).collect()}
    approx = {r["month_start"]: r["active_customers_approx"] for r in queries.approx_active_customers_monthly(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_clip_bounds_within_rank_tolerance(spark, data_dir):
    from walletlens.operators import clustering as cl
    from walletlens.plans.segmentation import SegmentationRun
    from walletlens.plans.run import WalletShareRun

    seg = SegmentationRun(WalletShareRun.from_dir(spark, data_dir))
    logged = seg.logged.toPandas()
    approx = {r["feature"]: (r["lower"], r["upper"]) for r in seg.winsor_bounds_approx().collect()}
    n = len(logged)
    for feature in cl.CLUSTER_FEATURES:
        values = np.sort(logged[feature].to_numpy())
        for q, got in zip((0.005, 0.995), approx[feature]):
            lo = values[max(0, min(n - 1, int(np.floor((q - 0.001) * n)) - 1))]
            hi = values[max(0, min(n - 1, int(np.ceil((q + 0.001) * n))))]
            assert lo <= got <= hi, (feature, q)
