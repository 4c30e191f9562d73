"""Segments: cluster profiles, readable names, assignment and playbook lookup.

A cluster is named "<spend> <basket> <payment>":

* spend: ``High-Value`` at or above the 67% quantile of the clusters' mean
  monetary value, ``Value`` at or below the 33% quantile, else ``Core``;
* basket: the largest of the Grocery, Electronics and other-category shares
  (``Mixed-Basket``), first listed wins ties;
* payment: the largest of the focal-card, cash/UPI, debit-card and
  other-bank-card shares, first listed wins ties; with a mean share of
  wallet at or below its 33% quantile, cross-card users become drifters and
  so do cash users.

Repeated names get " 2", " 3", ... in cluster order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_FEATURES = [
    "monetary",
    "sow_lifetime",
    "grocery_pct",
    "electronics_pct",
    "other_pct",
    "payment_pct_abc_bank_credit_card",
    "payment_pct_cash_upi",
    "payment_pct_debit_card",
    "payment_pct_other_bank_credit_card",
]

# Name parts, in tie-breaking order: the first listed wins a tie.
BASKETS = [("Grocery", "avg_grocery_pct"), ("Electronics", "avg_electronics_pct"), ("Mixed-Basket", "avg_other_pct")]
PAYMENT_HABITS = [
    ("ABC Loyalists", "avg_payment_pct_abc_bank_credit_card"),
    ("Cash/UPI Users", "avg_payment_pct_cash_upi"),
    ("Debit-First Users", "avg_payment_pct_debit_card"),
    ("Cross-Card Users", "avg_payment_pct_other_bank_credit_card"),
]
DRIFTER_NAMES = {"Cross-Card Users": "Cross-Card Drifters", "Cash/UPI Users": "Cash Drifters"}

# Playbook entry for a segment the playbook does not know.
DEFAULT_STRATEGY = {
    "strategy_objective": "Review",
    "segment_story": "Review the segment profile manually before assigning a campaign.",
    "recommended_offer": "Manual review required.",
}


def cluster_profiles(features: DataFrame, clusters: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Per-cluster means of the raw naming features, and the naming thresholds.

    ``clusters`` maps customer_id to a non-null cluster. The thresholds are
    33%/67% quantiles over the k cluster means; the k-row profile is small by
    construction, so they are computed from its collected rows.
    """
    joined = features.join(clusters.select("customer_id", cluster), "customer_id", "inner")
    profile = joined.groupBy(F.col(cluster).cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in PROFILE_FEATURES],
    )
    thresholds = profile.agg(
        F.percentile(F.col("avg_monetary"), F.array(F.lit(0.33), F.lit(0.67))).alias("spend"),
        F.percentile(F.col("avg_sow_lifetime"), F.array(F.lit(0.33), F.lit(0.67))).alias("sow"),
    ).first()
    spend = thresholds["spend"] or [None, None]
    sow = thresholds["sow"] or [None, None]
    return profile.withColumns(
        {
            "spend_lower": F.lit(spend[0]).cast("double"),
            "spend_upper": F.lit(spend[1]).cast("double"),
            "sow_lower": F.lit(sow[0]).cast("double"),
            "sow_upper": F.lit(sow[1]).cast("double"),
        }
    )


def _largest(options: list[tuple[str, str]]) -> Column:
    """Label of the largest column; the first listed wins ties (nulls lose)."""
    values = [F.coalesce(F.col(c), F.lit(float("-inf"))) for _, c in options]
    top = F.greatest(*values)
    label: Column = F.lit(options[-1][0])
    for (name, _), value in reversed(list(zip(options[:-1], values[:-1]))):
        label = F.when(value == top, F.lit(name)).otherwise(label)
    return label


def name_clusters(profiles: DataFrame) -> DataFrame:
    spend = (
        F.when(F.col("avg_monetary") >= F.col("spend_upper"), F.lit("High-Value"))
        .when(F.col("avg_monetary") <= F.col("spend_lower"), F.lit("Value"))
        .otherwise(F.lit("Core"))
    )
    payment = _largest(PAYMENT_HABITS)
    drifting = F.coalesce(F.col("avg_sow_lifetime") <= F.col("sow_lower"), F.lit(False))
    for habit, drifter in DRIFTER_NAMES.items():
        payment = F.when(drifting & (payment == F.lit(habit)), F.lit(drifter)).otherwise(payment)
    named = profiles.select("cluster_id", F.concat_ws(" ", spend, _largest(BASKETS), payment).alias("_name"))
    # A handful of clusters per name: a tiny window.
    seen = F.row_number().over(Window.partitionBy("_name").orderBy("cluster_id"))
    return named.select(
        "cluster_id",
        F.when(seen == 1, F.col("_name")).otherwise(F.concat(F.col("_name"), F.lit(" "), seen.cast("string"))).alias(
            "cluster_segment"
        ),
    )


def segment_profiles(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Per-segment size, data-quality counts, means and shares, largest first.

    ``segments`` maps customer_id to ``cluster_segment``.
    """
    joined = features.join(segments.select("customer_id", "cluster_segment"), "customer_id", "inner")
    measurable = F.col("has_measurable_sow")
    bounded = F.col("use_for_bounded_features")
    prof = joined.groupBy("cluster_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(measurable).alias("measurable_sow_count"),
        F.count_if(bounded).alias("bounded_sow_count"),
        F.count_if(measurable & ~bounded).alias("flagged_count"),
        F.avg("age").alias("avg_age"),
        F.avg("credit_card_limit").alias("avg_credit_limit"),
        F.avg("credit_card_apr").alias("avg_apr"),
        F.avg("tenure_days").alias("avg_tenure_days"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.avg("avg_ticket").alias("avg_ticket"),
        F.avg(F.when(bounded, F.col("sow_lifetime"))).alias("avg_sow_lifetime"),
        F.avg((F.col("trend_status") == F.lit("Declining")).cast("double")).alias("declining_share"),
        F.avg(F.col("is_dormant_cardholder").cast("double")).alias("dormant_share"),
        F.avg(F.coalesce(F.col("membership_type") == F.lit("Prime"), F.lit(False)).cast("double")).alias("prime_share"),
    )
    return prof.select(
        "cluster_segment",
        "customer_count",
        "measurable_sow_count",
        "bounded_sow_count",
        "flagged_count",
        (F.col("flagged_count") / F.col("customer_count")).alias("flagged_share"),
        "avg_age",
        "avg_credit_limit",
        "avg_apr",
        "avg_tenure_days",
        "avg_recency_days",
        "avg_frequency",
        "avg_monetary",
        "avg_ticket",
        "avg_sow_lifetime",
        "declining_share",
        "dormant_share",
        "prime_share",
    ).orderBy(F.col("customer_count").desc(), F.col("cluster_segment"))


def segment_strategy(profiles: DataFrame, playbook: DataFrame) -> DataFrame:
    """Attach story, offer and objective by exact segment name; unknown names get the review default."""
    book = playbook.select(
        F.col("segment_name").alias("cluster_segment"), "segment_story", "recommended_offer", "strategy_objective"
    )
    joined = profiles.join(book, "cluster_segment", "left")
    return joined.withColumns(
        {name: F.coalesce(F.col(name), F.lit(text)) for name, text in DEFAULT_STRATEGY.items()}
    ).orderBy(F.col("customer_count").desc(), F.col("cluster_segment"))


def renumber_by_monetary(assigned: DataFrame, features: DataFrame, cluster: str = "cluster_id") -> DataFrame:
    """Renumber clusters 0..k-1 by descending mean monetary value (k rows reach the driver)."""
    means = (
        assigned.join(features.select("customer_id", "monetary"), "customer_id")
        .groupBy(cluster)
        .agg(F.avg(F.col("monetary").cast("double")).alias("m"))
        .collect()
    )
    order = sorted(means, key=lambda r: (-(r["m"] if r["m"] is not None else float("-inf")), r[cluster]))
    mapping = {r[cluster]: i for i, r in enumerate(order)}
    expr: Column = F.lit(None).cast("int")
    for old, new in mapping.items():
        expr = F.when(F.col(cluster) == F.lit(old), F.lit(new)).otherwise(expr)
    return assigned.withColumn(cluster, expr.cast("int"))


def assign_segments(population: DataFrame, clustered: DataFrame, names: DataFrame) -> DataFrame:
    """Every cardholder: population, nullable cluster id and segment name."""
    with_cluster = population.join(clustered.select("customer_id", "cluster_id"), "customer_id", "left")
    with_name = with_cluster.join(F.broadcast(names), "cluster_id", "left")
    return with_name.select(
        "customer_id",
        "segment_population",
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.coalesce(F.col("rule_segment"), F.col("cluster_segment")).alias("cluster_segment"),
    )
