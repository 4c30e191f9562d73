"""Decline-risk modelling: labels, a class-balanced split, feature encoding,
a logistic regression and boosted trees.

The label says whether a cardholder's share of wallet fell between the two
halves of the card window. The features cover the same period as the label,
so the models describe decline rather than forecast it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_TRENDS = ("Declining", "Stable", "Improving")


def decline_labels(features: DataFrame) -> DataFrame:
    """1 for a declining share, 0 for stable or improving; undetermined customers are left out."""
    return features.where(F.col("trend_status").isin(*LABELLED_TRENDS)).select(
        "customer_id", (F.col("trend_status") == F.lit("Declining")).cast("int").alias("label")
    )


def test_quotas(class_sizes: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floor of the proportional share, then the remaining
    rows one each to the largest remainders (ties to the larger class)."""
    n = sum(class_sizes.values())
    total = math.ceil(test_share * n - 1e-12) if n else 0
    exact = {c: total * size / n for c, size in class_sizes.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    missing = total - sum(quotas.values())
    order = sorted(class_sizes, key=lambda c: (-(exact[c] - quotas[c]), -class_sizes[c], c))
    for c in order[:missing]:
        quotas[c] += 1
    return quotas


def stratified_split(labels: DataFrame, test_share: float, seed: int) -> DataFrame:
    """80/20-style split keeping the class balance exactly.

    Within each class, customers are ordered by a seeded hash of their id and
    the first ``quota`` go to test; the ranking is distributed (see
    :func:`walletlens.operators.ranking.rank_rows`).
    """
    from walletlens.operators.ranking import rank_rows

    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    quotas = test_quotas(sizes, test_share)
    keyed = labels.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ranked = rank_rows(keyed, [("_h", True), ("customer_id", True)], within=["label"])
    quota = F.lit(0)
    for label, q in quotas.items():
        quota = F.when(F.col("label") == F.lit(label), F.lit(q)).otherwise(quota)
    return ranked.select(
        "customer_id",
        F.col("label").cast("int").alias("label"),
        F.when(F.col("rank") <= quota, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


# ------------------------------------------------------------------ encoding

CATEGORICAL_FEATURES = ("gender", "membership_type")


def numeric_model_features(payment_columns: list[str]) -> list[str]:
    """The numeric model inputs: attributes, behaviour, mixes and the lifetime share."""
    return [
        "age",
        "credit_card_limit",
        "credit_card_apr",
        "tenure_days",
        "recency_days",
        "frequency",
        "monetary",
        "avg_ticket",
        "grocery_pct",
        "electronics_pct",
        "other_pct",
        *payment_columns,
        "sow_lifetime",
    ]


def field_label(column: str) -> str:
    """``membership_type`` -> ``Membership_Type``: the prefix of an indicator name."""
    return "_".join(part.capitalize() for part in column.split("_"))


class FeatureEncoder:
    """Standardized numerics and one indicator per category level, fitted on one set of rows.

    Statistics skip nulls; a null numeric encodes as 0; a constant numeric is
    0 everywhere; a level not seen when fitting, or a null, is 0 in every
    indicator. Only the statistics and the sorted level lists (bounded by the
    number of distinct levels) are collected.
    """

    def __init__(self, numeric: list[str], categorical: tuple[str, ...] = CATEGORICAL_FEATURES):
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.stats: dict[str, tuple[float | None, float | None]] = {}
        self.levels: dict[str, list[str]] = {}

    def fit(self, rows: DataFrame, max_levels: int = 10_000) -> "FeatureEncoder":
        from walletlens.operators.broadcast import collect_bounded

        agg = rows.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(self.numeric)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(self.numeric)],
        ).first()
        self.stats = {c: (agg[f"m{i}"], agg[f"s{i}"]) for i, c in enumerate(self.numeric)}
        for c in self.categorical:
            values = collect_bounded(
                rows.where(F.col(c).isNotNull()).select(c).distinct(), max_levels, f"levels of {c}"
            )
            self.levels[c] = sorted(r[c] for r in values)
        return self

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names.extend(f"{field_label(c)}={v}" for v in self.levels[c])
        return names

    def columns(self) -> list:
        out = []
        for c in self.numeric:
            mean, sd = self.stats[c]
            value = F.col(c).cast("double")
            if mean is None or sd is None or not sd > 0:
                out.append(F.lit(0.0).alias(c))
            else:
                out.append(F.coalesce((value - F.lit(mean)) / F.lit(sd), F.lit(0.0)).alias(c))
        for c in self.categorical:
            for v in self.levels[c]:
                out.append(
                    F.coalesce(F.col(c) == F.lit(v), F.lit(False)).cast("double").alias(f"{field_label(c)}={v}")
                )
        return out

    def transform(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns, the encoded columns and a ``features`` vector of them."""
        from pyspark.ml.feature import VectorAssembler

        wide = rows.select(*keep, *self.columns())
        assembler = VectorAssembler(inputCols=self.feature_names, outputCol="features", handleInvalid="keep")
        return assembler.transform(wide)

    def long(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        wide = rows.select(*keep, *self.columns())
        return wide.unpivot(keep, self.feature_names, "feature_name", "value")


def labelled_features(split: DataFrame, features: DataFrame) -> DataFrame:
    return split.join(features, "customer_id", "inner")


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Weight ``n / (2 * n_class)`` per row, from the class sizes of ``rows``."""
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n = sum(sizes.values())
    weight = F.lit(0.0)
    for label, size in sizes.items():
        weight = F.when(F.col("label") == F.lit(label), F.lit(n / (2.0 * size))).otherwise(weight)
    return rows.withColumn("weight", weight)


def fit_logistic(train: DataFrame, max_iter: int):
    """L2 logistic regression with balanced class weights.

    The objective 0.5 * |w|^2 + sum_i weight_i * logloss_i equals the library's
    weighted-mean objective with ``regParam = 1 / sum(weight)``; with balanced
    weights the weights sum to the number of rows. The intercept is not
    penalised; inputs are already standardized.
    """
    from pyspark.ml.classification import LogisticRegression

    weighted = balanced_weights(train)
    total = weighted.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / total,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
    )
    return model.fit(weighted.withColumn("label", F.col("label").cast("double")))


def fit_boosted_trees(train: DataFrame, config):
    """Gradient-boosted trees on log loss.

    Minimum child weight w on log loss bounds a child's summed Hessian
    p(1 - p) <= 0.25 per row, so at least ceil(w / 0.25) rows per child.
    Feature sampling is per split here; there is no L2 leaf penalty.
    """
    import math

    from pyspark.ml.classification import GBTClassifier

    model = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=config.gbt_trees,
        maxDepth=config.gbt_max_depth,
        stepSize=config.gbt_learning_rate,
        subsamplingRate=config.gbt_subsample,
        featureSubsetStrategy=str(config.gbt_feature_subset),
        minInstancesPerNode=int(math.ceil(config.gbt_min_child_weight / 0.25)),
        seed=config.seed,
        lossType="logistic",
    )
    return model.fit(train.withColumn("label", F.col("label").cast("double")))


def positive_probability(model, rows: DataFrame, keep: list[str], out: str = "score") -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias(out))


def coefficients(model, names: list[str]) -> DataFrame:
    """Named coefficients, largest magnitude first, ties by name."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    frame = spark.createDataFrame(rows, "feature_name string, coefficient double")
    return frame.orderBy(F.abs("coefficient").desc(), "feature_name")
