"""Segmentation on top of a wallet-share run.

Dormant and return-heavy cardholders are rule segments; the measurable ones
are clustered with k-means for each candidate k, the k with the best sampled
silhouette is kept, clusters are renumbered by descending mean monetary value
and named from their profiles, and the playbook supplies story, offer and
objective per segment.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.operators import clustering as cl
from walletlens.operators import features as feat
from walletlens.operators import segments as seg
from walletlens.plans.run import WalletShareRun
from walletlens.session import cut_lineage


class SegmentationRun:
    def __init__(self, wallet: WalletShareRun, restarts: int | None = None):
        self.wallet = wallet
        self.config = wallet.config
        self.restarts = restarts or self.config.kmeans_restarts

    @cached_property
    def features(self) -> DataFrame:
        return cut_lineage(self.wallet.features)

    @cached_property
    def population(self) -> DataFrame:
        return feat.route_population(self.features)

    @cached_property
    def measurable(self) -> DataFrame:
        return cl.measurable_customers(self.features, self.population)

    @cached_property
    def logged(self) -> DataFrame:
        return cl.logged_features(self.measurable)

    @cached_property
    def scales(self) -> list[cl.FeatureScale]:
        """Clipping bounds, means and deviations that lead from features to the matrix."""
        return cl.fit_scales(self.measurable, self.config)

    @cached_property
    def matrix(self) -> DataFrame:
        return cut_lineage(cl.scaled_features(self.measurable, self.scales))

    def winsor_bounds_approx(self) -> DataFrame:
        return cl.winsor_bounds_approx(self.logged, cl.CLUSTER_FEATURES, self.config.clip_lower, self.config.clip_upper)

    @cached_property
    def sweep(self) -> cl.KMeansSweep:
        return cl.kmeans_sweep(self.matrix, cl.CLUSTER_FEATURES, self.config, restarts=self.restarts)

    def labelled(self, k: int) -> DataFrame:
        return cl.assign_nearest(self.matrix, cl.CLUSTER_FEATURES, self.sweep.fits[k].centers)

    @cached_property
    def k_evaluation(self) -> DataFrame:
        """k, inertia, sampled silhouette of that k's clusters, and the chosen k."""
        rows = []
        for k, fit in sorted(self.sweep.fits.items()):
            s = cl.silhouette_sampled(
                self.labelled(k), cl.CLUSTER_FEATURES, "cluster_id", self.config.silhouette_sample_rows, self.config.seed
            ).first()["silhouette"]
            rows.append((k, float(fit.inertia), s))
        frame = self.wallet.spark.createDataFrame(rows, "k int, inertia double, silhouette_score double")
        return cl.select_k(frame)

    @cached_property
    def selected_k(self) -> int:
        return self.k_evaluation.where(F.col("selected_k")).first()["k"]

    @cached_property
    def clusters(self) -> DataFrame:
        """customer_id -> cluster_id of the chosen clustering, renumbered by mean monetary."""
        labelled = self.labelled(self.selected_k).select("customer_id", "cluster_id")
        return seg.renumber_by_monetary(labelled, self.features).persist(StorageLevel.MEMORY_AND_DISK)

    def cluster_centers(self) -> DataFrame:
        """Centres of the chosen clustering in standardized feature space."""
        return cl.cluster_centers(self.matrix, self.clusters, cl.CLUSTER_FEATURES)

    @cached_property
    def profiles(self) -> DataFrame:
        return seg.cluster_profiles(self.features, self.clusters)

    @cached_property
    def names(self) -> DataFrame:
        return seg.name_clusters(self.profiles)

    @cached_property
    def assignments(self) -> DataFrame:
        # `names` has one row per cluster: at most max(k_values) rows.
        return seg.assign_segments(self.population, self.clusters, self.names)

    def segment_profiles(self) -> DataFrame:
        return seg.segment_profiles(self.features, self.assignments)

    def segment_strategy(self) -> DataFrame:
        playbook = self.wallet.tables.segment_playbook
        if playbook is None:
            raise ValueError("the segment playbook table is needed for the strategy")
        return seg.segment_strategy(self.segment_profiles(), playbook)
