"""Run settings: the values that decide what a run computes."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WalletConfig:
    """Business rules and model settings of a run.

    The defaults are the published methodology: the focal card whose share of
    wallet is measured, a fiscal year that starts in August, the two named
    merchant categories, a +/-0.05 trend band, 0.5%/99.5% clipping before
    clustering, k-means over k = 4, 5, 6 with 50 restarts, an 80/20 split and
    boosted trees of 300 depth-4 trees.
    """

    focal_payment_method: str = "ABC Bank Credit Card"
    fiscal_year_start_month: int = 8
    grocery_category: str = "Grocery"
    electronics_category: str = "Electronics"
    trend_threshold: float = 0.05
    clip_lower: float = 0.005
    clip_upper: float = 0.995
    k_values: tuple[int, ...] = (4, 5, 6)
    kmeans_restarts: int = 50
    kmeans_settled_share: float = 0.001
    seed: int = 42
    silhouette_sample_rows: int = 10_000
    test_share: float = 0.2
    gbt_trees: int = 300
    gbt_max_depth: int = 4
    gbt_learning_rate: float = 0.05
    gbt_subsample: float = 0.85
    gbt_feature_subset: float = 0.85
    gbt_min_child_weight: float = 3.0
    logistic_max_iter: int = 2000
    driver_count: int = 3
    importance_features: int = 15
    heatmap_features: int = 16
    # Largest lookup, conflict-id or centroid table that is ever broadcast.
    max_broadcast_rows: int = 1_000_000
    # A customer holding at least this share of all rows is joined apart, by
    # broadcast; at most 1 / share customers can qualify.
    hot_key_share: float = 0.01
