"""Report tables: the data behind the segment, delta, curve, lift, heat-map
and projection charts, computed from the feature table joined to a
segment-and-score table.

Column names of the segment-and-score table are resolved through aliases, so
tables written by older tools still load.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.operators.broadcast import checked_small
from walletlens.operators.clustering import standardize
from walletlens.operators.ranking import group_quantiles

# Canonical report column -> accepted source names, first match wins.
ALIASES = {
    "segment_name": ["Segment_Name", "segment_name", "cluster_segment", "Segment"],
    "cluster_id": ["Cluster_ID", "cluster_id"],
    "share_of_wallet": ["Share_of_Wallet", "share_of_wallet", "SoW_lifetime", "sow_lifetime", "Size_of_Wallet", "SoW"],
    "target": ["Is_Target_Platinum", "Is_Target", "target", "trend_status"],
    "score": ["Pred_Prob_Platinum", "decline_risk_score", "score", "Predicted_Probability"],
    "sow_delta": ["SoW_Delta", "sow_delta", "SoW_H2_minus_H1", "sow_h2_minus_h1"],
    "pca_dim1": ["PCA_Dim1", "pca_dim1", "PC1", "PCA1"],
    "pca_dim2": ["PCA_Dim2", "pca_dim2", "PC2", "PCA2"],
}
REQUIRED = ("segment_name", "cluster_id", "share_of_wallet", "target", "score")

# Positive spellings of a text target.
POSITIVE_TARGETS = ("declining", "1", "true", "yes")

REPORT_FEATURES = [
    "age",
    "credit_card_limit",
    "credit_card_apr",
    "tenure_days",
    "recency_days",
    "frequency",
    "monetary",
    "avg_ticket",
    "n_active_rows",
    "grocery_pct",
    "electronics_pct",
    "other_pct",
    "payment_pct_debit_card",
    "payment_pct_other_bank_credit_card",
    "payment_pct_abc_bank_credit_card",
    "payment_pct_cash_upi",
    "payment_pct_metro_wallet",
    "payment_pct_gift_voucher",
    "sow_lifetime",
    "sow_h2_minus_h1",
]


def resolve(df: DataFrame, canonical: str) -> str | None:
    lowered = {c.lower(): c for c in df.columns}
    for name in ALIASES[canonical]:
        if name in df.columns:
            return name
        if name.lower() in lowered:
            return lowered[name.lower()]
    return None


def binarize_target(col: Column, is_text: bool, any_positive_word: bool = True) -> Column:
    """Text: positive when trimmed lower-case text is a positive spelling; when
    no row uses one, the text is read as a number (0 when it is not one).
    Numbers: null is 0, otherwise truncated to an integer."""
    number = F.coalesce(col.cast("string").try_cast("double"), F.lit(0.0)).cast("int")
    if is_text and any_positive_word:
        return F.coalesce(F.lower(F.trim(col)).isin(*POSITIVE_TARGETS), F.lit(False)).cast("int")
    if is_text:
        return number
    return F.coalesce(col.cast("double"), F.lit(0.0)).cast("int")


def report_base_table(features: DataFrame, segment_risk: DataFrame) -> DataFrame:
    """One row per cardholder: every feature plus the canonical report columns.

    The segment-and-score table must name a segment, a cluster and a score;
    if it holds a customer twice, its first row (in read order) is used. A score
    that is no number becomes null, which the evaluation tables leave out.
    """
    missing = [c for c in ("segment_name", "cluster_id", "score") if resolve(segment_risk, c) is None]
    if missing:
        raise ValueError(f"segment-and-score table lacks required columns: {missing}")
    seg = segment_risk.select(
        "customer_id",
        F.col(resolve(segment_risk, "segment_name")).alias("segment_name"),
        F.col(resolve(segment_risk, "cluster_id")).cast("int").alias("cluster_id"),
        F.col(resolve(segment_risk, "score")).cast("string").try_cast("double").alias("score"),
        F.monotonically_increasing_id().alias("_order"),
    )
    first = seg.groupBy("customer_id").agg(
        F.min_by(F.struct("segment_name", "cluster_id", "score"), F.col("_order")).alias("_s")
    ).select("customer_id", "_s.*")
    base = features.join(first, "customer_id", "left")
    for canonical in ("share_of_wallet", "target"):
        if resolve(features, canonical) is None:
            raise ValueError(f"feature table lacks a column for {canonical}: one of {ALIASES[canonical]}")
    target_col = resolve(features, "target")
    if target_col:
        is_text = dict(features.dtypes)[target_col] == "string"
        any_word = (
            is_text
            and features.where(F.lower(F.trim(F.col(target_col))).isin(*POSITIVE_TARGETS)).limit(1).count() > 0
        )
        target = binarize_target(F.col(target_col), is_text, any_word)
    else:
        target = F.lit(0)
    delta_col = resolve(features, "sow_delta")
    extra = {
        "share_of_wallet": F.col(resolve(features, "share_of_wallet")).cast("double"),
        "sow_delta": F.col(delta_col).cast("double") if delta_col else F.lit(None).cast("double"),
        "target": target.cast("int"),
    }
    for dim in ("pca_dim1", "pca_dim2"):
        found = resolve(features, dim)
        if found and found != dim:
            extra[dim] = F.col(found).cast("double")
    return base.withColumns(extra)


def report_columns(base: DataFrame) -> DataFrame:
    return base.select("customer_id", "segment_name", "cluster_id", "share_of_wallet", "sow_delta", "target", "score")


def segment_distribution(base: DataFrame) -> DataFrame:
    """Exact box-plot statistics of the share of wallet per segment (out-of-bounds kept)."""
    rows = base.where(F.col("share_of_wallet").isNotNull() & F.col("segment_name").isNotNull()).select(
        "customer_id", "segment_name", F.col("share_of_wallet").alias("v")
    )
    q = group_quantiles(rows, ["segment_name"], "v", [0.25, 0.5, 0.75])
    quartiles = q.groupBy("segment_name").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("value"))
    quartiles = quartiles.toDF("segment_name", "q1", "median", "q3")
    return _box_from_quartiles(rows, quartiles)


def approx_segment_distribution(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics from approximate quartiles, for very large segments."""
    rows = base.where(F.col("share_of_wallet").isNotNull() & F.col("segment_name").isNotNull()).select(
        "customer_id", "segment_name", F.col("share_of_wallet").alias("v")
    )
    quartiles = rows.groupBy("segment_name").agg(
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q")
    ).select("segment_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _box_from_quartiles(rows, quartiles)


def _box_from_quartiles(rows: DataFrame, quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    low = F.col("q1") - F.lit(1.5) * iqr
    high = F.col("q3") + F.lit(1.5) * iqr
    quartiles, small = checked_small(quartiles, 100_000)
    joined = rows.join(F.broadcast(quartiles) if small else quartiles, "segment_name")
    stats = joined.groupBy("segment_name", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("v") >= low, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= high, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < low) | (F.col("v") > high)).alias("outliers"),
    )
    return stats.select(
        "segment_name", "rows", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    ).orderBy(F.col("median").desc(), "segment_name")


def segment_delta(base: DataFrame) -> DataFrame:
    """Mean of every defined half-window change per segment, ascending."""
    rows = base.where(F.col("sow_delta").isNotNull() & F.col("segment_name").isNotNull())
    out = rows.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("sow_delta").alias("mean_delta")
    )
    return out.withColumn("is_non_negative", F.col("mean_delta") >= 0).orderBy("mean_delta", "segment_name")


def centroid_matrix(
    base: DataFrame, features: list[str] = REPORT_FEATURES, supplied: DataFrame | None = None
) -> DataFrame:
    """Per cluster, the mean z-score (over all cardholders) of each feature.

    A centroid table supplied by the caller (cluster_id, feature, centroid_z)
    is used as it is.
    """
    if supplied is not None:
        return supplied.select(F.col("cluster_id").cast("int"), "feature", F.col("centroid_z").cast("double"))
    cast = base.select("customer_id", "cluster_id", *[F.col(c).cast("double").alias(c) for c in features])
    z = standardize(cast, features, keep=["customer_id", "cluster_id"])
    means = z.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in features])
    return means.unpivot("cluster_id", features, "feature", "centroid_z").select(
        F.col("cluster_id").cast("int"), "feature", F.coalesce(F.col("centroid_z"), F.lit(0.0)).alias("centroid_z")
    )


def top_spread_features(centroids: DataFrame, top: int = 16) -> DataFrame:
    """Features whose centroids vary most across clusters (sample deviation), a top-k report."""
    spread = centroids.groupBy("feature").agg(F.stddev_samp("centroid_z").alias("spread"))
    ranked = spread.orderBy(F.col("spread").desc_nulls_last(), "feature").limit(top).collect()
    spark = centroids.sparkSession
    rows = [(r["feature"], r["spread"], i + 1) for i, r in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, spread double, rank int")


def pca_projection(base: DataFrame, features: list[str] = REPORT_FEATURES, components: int = 2) -> DataFrame:
    """Coordinates on the leading principal components of the standardized features.

    Coordinates already present in the base table are used as they are.

    Nulls and infinities become 0 before standardizing. The components are
    fitted with MLlib (the covariance is a d x d aggregate); each is signed so
    that its largest absolute loading is positive, and the projection is a
    JVM-side dot product.
    """
    from pyspark.ml.feature import PCA, VectorAssembler

    if components == 2 and {"pca_dim1", "pca_dim2"} <= set(base.columns):
        return base.select("customer_id", F.col("pca_dim1").cast("double"), F.col("pca_dim2").cast("double"))
    clean = base.select(
        "customer_id",
        *[
            F.when(F.col(c).isNull() | F.col(c).cast("double").isin(float("inf"), float("-inf")), F.lit(0.0))
            .otherwise(F.col(c).cast("double"))
            .alias(c)
            for c in features
        ],
    )
    z = standardize(clean, features, keep=["customer_id"])
    vectors = VectorAssembler(inputCols=features, outputCol="_x").transform(z)
    model = PCA(k=components, inputCol="_x", outputCol="_p").fit(vectors)
    pc = np.array(model.pc.toArray())
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    dims = []
    for j in range(pc.shape[1]):
        total = None
        for c, w in zip(features, pc[:, j]):
            term = F.col(c) * F.lit(float(w))
            total = term if total is None else total + term
        dims.append(total.alias(f"pca_dim{j + 1}"))
    return z.select("customer_id", *dims)


def pca_centroids(base: DataFrame, projection: DataFrame) -> DataFrame:
    joined = projection.join(base.select("customer_id", "cluster_id"), "customer_id")
    return (
        joined.where(F.col("cluster_id").isNotNull())
        .groupBy(F.col("cluster_id").cast("int").alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("members"), F.avg("pca_dim1").alias("pca_dim1"), F.avg("pca_dim2").alias("pca_dim2"))
        .orderBy("cluster_id")
    )


def scored_rows(base: DataFrame) -> DataFrame:
    """Rows with a score, as (customer_id, label, score) for the curve and lift tables."""
    return base.where(F.col("score").isNotNull()).select(
        "customer_id", F.col("target").alias("label"), "score"
    )


