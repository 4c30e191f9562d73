"""Decline-risk modelling on top of a wallet-share run.

Customers with a known trend are labelled (1 = declining share), split 80/20
by class, encoded with training statistics, and scored by a class-balanced
logistic regression and by boosted trees; held-out metrics and calibration
describe both. The trees are then refitted on every labelled customer to give
in-sample risk scores, with per-customer drivers from tree Shapley values.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.functions.text import method_column_name
from walletlens.operators import evaluation as ev
from walletlens.operators import explain
from walletlens.operators import risk
from walletlens.plans.run import WalletShareRun
from walletlens.session import cut_lineage, require_checkpoint_dir


class RiskRun:
    def __init__(self, wallet: WalletShareRun, model_dir: str | None = None):
        self.wallet = wallet
        self.config = wallet.config
        self.spark = wallet.spark
        self._model_dir = model_dir

    @property
    def model_dir(self) -> str:
        if self._model_dir is None:
            self._model_dir = os.path.join(require_checkpoint_dir(self.spark), "walletlens-models")
        return self._model_dir

    @cached_property
    def numeric(self) -> list[str]:
        return risk.numeric_model_features([method_column_name(m) for m in self.wallet.payment_methods])

    @cached_property
    def features(self) -> DataFrame:
        return cut_lineage(self.wallet.features)

    @cached_property
    def labels(self) -> DataFrame:
        return risk.decline_labels(self.features)

    @cached_property
    def split(self) -> DataFrame:
        ev.require_both_classes(self.labels)
        return risk.stratified_split(self.labels, self.config.test_share, self.config.seed).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    @cached_property
    def labelled(self) -> DataFrame:
        return cut_lineage(risk.labelled_features(self.split, self.features))

    @cached_property
    def encoder(self) -> risk.FeatureEncoder:
        train = self.labelled.where(F.col("split") == F.lit("train"))
        return risk.FeatureEncoder(self.numeric).fit(train)

    def encoded_long(self) -> DataFrame:
        return self.encoder.long(self.labelled, ["customer_id", "split"])

    @cached_property
    def encoded(self) -> DataFrame:
        return self.encoder.transform(self.labelled, ["customer_id", "split", "label"]).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    @cached_property
    def train(self) -> DataFrame:
        return self.encoded.where(F.col("split") == F.lit("train"))

    @cached_property
    def test(self) -> DataFrame:
        return self.encoded.where(F.col("split") == F.lit("test"))

    # ------------------------------------------------------------- logistic

    @cached_property
    def logistic(self):
        """The fitted regression, read back from its saved form.

        A freshly fitted one holds on to its session, which cannot be sent to
        tasks once the session has observed a written table.
        """
        from pyspark.ml.classification import LogisticRegressionModel

        path = os.path.join(self.model_dir, f"logistic-{uuid.uuid4().hex[:12]}")
        risk.fit_logistic(self.train, self.config.logistic_max_iter).write().save(path)
        return LogisticRegressionModel.load(path)

    def logistic_scores(self) -> DataFrame:
        return risk.positive_probability(self.logistic, self.test, ["customer_id", "label"])

    def logistic_coefficients(self) -> DataFrame:
        return risk.coefficients(self.logistic, self.encoder.feature_names)

    # ---------------------------------------------------------------- trees

    @cached_property
    def boosted(self):
        return risk.fit_boosted_trees(self.train, self.config)

    @cached_property
    def boosted_scores(self) -> DataFrame:
        scores = risk.positive_probability(self.boosted, self.test, ["customer_id", "label"])
        return scores.withColumn("decision", F.col("score") >= F.lit(0.5)).persist(StorageLevel.MEMORY_AND_DISK)

    def calibration(self) -> DataFrame:
        return ev.calibration_bins(self.boosted_scores)

    def model_metrics(self) -> DataFrame:
        split_counts = self.split.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
            F.count_if(F.col("label") == 1).alias("declining_rows"),
            F.count_if(F.col("label") == 0).alias("non_declining_rows"),
        ).first()
        logit = self.logistic_scores().persist(StorageLevel.MEMORY_AND_DISK)
        gbt = self.boosted_scores
        at = ev.precision_recall_at(gbt, 0.5).first()
        test_rows = split_counts["test_rows"]
        row = (
            split_counts["train_rows"],
            test_rows,
            split_counts["declining_rows"],
            split_counts["non_declining_rows"],
            ev.roc_auc(logit).first()[0],
            ev.average_precision(logit).first()[0],
            ev.top_decile_precision(logit).first()["precision"],
            ev.roc_auc(gbt).first()[0],
            ev.average_precision(gbt).first()[0],
            at["precision"],
            at["recall"],
            ev.top_decile_precision(gbt).first()["precision"],
            ev.brier_score(gbt).first()["brier_score"],
            max(1, -(-test_rows // 10)),
        )
        schema = (
            "train_rows bigint, test_rows bigint, declining_rows bigint, non_declining_rows bigint, "
            "logit_roc_auc double, logit_average_precision double, logit_top_decile_precision double, "
            "gbt_roc_auc double, gbt_average_precision double, gbt_precision double, gbt_recall double, "
            "gbt_top_decile_precision double, gbt_brier_score double, top_decile_rows bigint"
        )
        return self.spark.createDataFrame([row], schema)

    # -------------------------------------------------------- in-sample refit

    @cached_property
    def full_encoder(self) -> risk.FeatureEncoder:
        return risk.FeatureEncoder(self.numeric).fit(self.labelled)

    @cached_property
    def full_encoded(self) -> DataFrame:
        return self.full_encoder.transform(self.labelled, ["customer_id", "label"]).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    @cached_property
    def refitted(self):
        return risk.fit_boosted_trees(self.full_encoded, self.config)

    @cached_property
    def risk_scores(self) -> DataFrame:
        return risk.positive_probability(
            self.refitted, self.full_encoded, ["customer_id"], "decline_risk_score"
        ).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _contributions(self):
        frame, bias = explain.feature_contributions(
            self.spark, self.refitted, self.full_encoded, self.full_encoder.feature_names, self.model_dir
        )
        return frame.persist(StorageLevel.MEMORY_AND_DISK), bias

    @property
    def contributions(self) -> DataFrame:
        return self._contributions[0]

    @property
    def bias(self) -> float:
        return self._contributions[1]

    def top_drivers(self) -> DataFrame:
        return explain.top_drivers(self.contributions, self.config.driver_count)

    def driver_importance(self) -> DataFrame:
        return explain.driver_importance(self.contributions, self.config.importance_features)
