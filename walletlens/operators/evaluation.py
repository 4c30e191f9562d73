"""Ranking-quality and calibration measures of a score against a 0/1 label.

All functions take a frame with a key, a 0/1 label and a non-null numeric
score. Threshold curves work on one row per distinct score, so tied scores
enter together; per-row orderings break ties by the key. Running counts come
from :func:`walletlens.operators.ranking.rank_rows`, never from a window over
the whole table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.operators.ranking import group_quantiles, rank_rows


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``positives``, ``negatives`` and ``rows``; used to check both classes exist."""
    return df.agg(
        F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("bigint").alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count(F.lit(1)).alias("rows"),
    )


def require_both_classes(df: DataFrame, label: str = "label") -> None:
    row = class_counts(df, label).first()
    if row["positives"] == 0 or row["negatives"] == 0:
        raise ValueError("the scored rows need both a positive and a negative label")


def require_a_positive(df: DataFrame, label: str = "label") -> None:
    if class_counts(df, label).first()["positives"] == 0:
        raise ValueError("the scored rows need at least one positive label")


def threshold_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score, highest first by ``rank``: positives and negatives
    at that score and cumulated down to it, plus the class totals."""
    per_score = (
        df.groupBy(F.col(score).alias("threshold"))
        .agg(F.sum(F.col(label)).cast("bigint").alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    totals = per_score.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    ranked = rank_rows(per_score, [("threshold", False)], sums={"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})
    return ranked.withColumns(
        {"total_pos": F.lit(totals["p"] or 0).cast("bigint"), "total_neg": F.lit(totals["n"] or 0).cast("bigint")}
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting one half."""
    t = threshold_counts(df, label, score)
    pairs = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") * F.lit(0.5))
    return t.agg(
        F.sum(pairs).alias("_pairs"), F.max("total_pos").alias("_p"), F.max("total_neg").alias("_n")
    ).select(F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_pairs") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


def average_precision(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Step sum of precision times recall increment over distinct thresholds."""
    t = threshold_counts(df, label, score)
    step = F.col("pos").cast("double") / F.col("total_pos") * (
        F.col("cum_pos").cast("double") / (F.col("cum_pos") + F.col("cum_neg"))
    )
    return t.agg(F.sum(step).alias("_ap"), F.max("total_pos").alias("_p")).select(
        F.when(F.col("_p") > 0, F.col("_ap")).alias("average_precision")
    )


def precision_recall_at(df: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    positive = F.col(score) >= F.lit(threshold)
    counts = df.agg(
        F.count_if(positive & (F.col(label) == 1)).alias("tp"),
        F.count_if(positive & (F.col(label) == 0)).alias("fp"),
        F.count_if(~positive & (F.col(label) == 1)).alias("fn"),
    )
    return counts.select(
        F.lit(float(threshold)).alias("threshold"),
        "tp",
        "fp",
        "fn",
        F.coalesce(_ratio(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(_ratio(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
    )


def brier_score(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    return df.agg(
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier_score"), F.count(F.lit(1)).alias("rows")
    )


def score_deciles(df: DataFrame, key: str = "customer_id", label: str = "label", score: str = "score") -> DataFrame:
    """Rank by score (highest first, ties by key) and decile cut by rank:
    decile = max(1, ceil(10 * (rank - 1) / (n - 1))), 1 when n = 1."""
    n = df.count()
    ranked = rank_rows(df.select(key, score, label), [(score, False), (key, True)])
    if n <= 1:
        decile = F.lit(1)
    else:
        decile = F.greatest(F.lit(1), F.ceil(F.lit(10.0) * (F.col("rank") - 1) / F.lit(n - 1)))
    return ranked.select(
        key, F.col(score).cast("double").alias("score"), F.col(label).cast("int").alias("label"), "rank",
        decile.cast("int").alias("decile"),
    )


def top_decile_precision(df: DataFrame, key: str = "customer_id", label: str = "label", score: str = "score") -> DataFrame:
    n = df.count()
    m = max(1, -(-n // 10))
    ranked = rank_rows(df.select(key, score, label), [(score, False), (key, True)])
    top = ranked.where(F.col("rank") <= m).agg(F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("positives"))
    return top.select(
        F.lit(m).cast("bigint").alias("top_rows"),
        "positives",
        (F.col("positives") / F.lit(m)).alias("precision") if n > 0 else F.lit(None).cast("double").alias("precision"),
    )


def lift_and_gains(df: DataFrame, key: str = "customer_id", label: str = "label", score: str = "score") -> DataFrame:
    """Per rank decile: rows, positives, gain and population share at its last
    rank, the largest running lift inside it and the lift at its end."""
    n = df.count()
    positives_total = df.agg(F.coalesce(F.sum(label), F.lit(0))).first()[0]
    base = df.select(key, score, F.col(label).cast("int").alias("_y"))
    ranked = rank_rows(base, [(score, False), (key, True)], sums={"_cum_pos": F.col("_y")})
    decile = (
        F.lit(1)
        if n <= 1
        else F.greatest(F.lit(1), F.ceil(F.lit(10.0) * (F.col("rank") - 1) / F.lit(max(n - 1, 1))))
    )
    gain = (
        F.col("_cum_pos") / F.lit(float(positives_total)) if positives_total else F.lit(None).cast("double")
    )
    share = F.col("rank") / F.lit(float(max(n, 1)))
    points = ranked.select(
        decile.cast("int").alias("decile"), "rank", "_y", gain.alias("_gain"), share.alias("_share")
    ).withColumn("_lift", F.col("_gain") / F.col("_share"))
    return points.groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_y").cast("bigint").alias("positives"),
        F.max_by("_gain", "rank").alias("cumulative_gain"),
        F.max("_share").alias("population_share"),
        F.max("_lift").alias("lift"),
        F.max_by("_lift", "rank").alias("lift_at_end"),
    )


def calibration_bins(df: DataFrame, bins: int = 10, key: str = "customer_id", label: str = "label", score: str = "score") -> DataFrame:
    """Score-quantile bins; a score on an inner edge goes to the lower bin; empty bins are omitted."""
    probs = [i / bins for i in range(1, bins)]
    edges = group_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], score, probs).collect()
    inner = [float(r["value"]) for r in edges if r["value"] is not None]
    below = F.lit(0)
    for edge in inner:
        below = below + (F.lit(edge) < F.col(score)).cast("int")
    binned = df.withColumn("bin", below.cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(score).cast("double")).alias("mean_predicted_probability"),
        F.avg(F.col(label).cast("double")).alias("observed_decline_rate"),
    )


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", drop_intermediate: bool = True) -> DataFrame:
    """Start point plus one point per distinct threshold; collinear interior points dropped."""
    t = threshold_counts(df, label, score)
    points = t.select(
        "threshold", "rank", "pos", "neg",
        _ratio(F.col("cum_neg"), F.col("total_neg")).alias("fpr"),
        _ratio(F.col("cum_pos"), F.col("total_pos")).alias("tpr"),
    )
    if drop_intermediate:
        last = t.agg(F.max("rank")).first()[0] or 0
        nxt = t.select((F.col("rank") - 1).alias("rank"), F.col("pos").alias("_next_pos"), F.col("neg").alias("_next_neg"))
        points = points.join(nxt, "rank", "left").where(
            (F.col("rank") == 1)
            | (F.col("rank") == F.lit(last))
            | (F.col("pos") != F.col("_next_pos"))
            | (F.col("neg") != F.col("_next_neg"))
        )
    start = t.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points.select(F.col("threshold").cast("double"), "fpr", "tpr"))


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at each distinct threshold, the (recall 0, precision 1)
    end point, and the base rate on every row."""
    t = threshold_counts(df, label, score)
    points = t.select(
        F.col("threshold").cast("double").alias("threshold"),
        _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        _ratio(F.col("cum_pos"), F.col("total_pos")).alias("recall"),
    )
    end = t.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    counts = class_counts(df, label).first()
    base_rate = counts["positives"] / counts["rows"] if counts["rows"] else None
    return points.unionByName(end).withColumn("base_rate", F.lit(base_rate).cast("double"))
