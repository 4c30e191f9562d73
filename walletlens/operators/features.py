"""The customer feature table: one wide row per cardholder.

Everything comes from the cardholder table joined once to the per-customer
activity aggregate (see :func:`walletlens.operators.wallet.customer_activity`);
a cardholder without matched transactions gets zero spend, null shares and
false flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.functions.share import guarded_share, share_flags
from walletlens.functions.text import method_column_name
from walletlens.operators.wallet import MONEY_SUM, half_window_columns

CARDHOLDER_COLUMNS = [
    "customer_id",
    "age",
    "gender",
    "membership_type",
    "credit_card_open_date",
    "credit_card_closed_date",
    "credit_card_limit",
    "credit_card_apr",
]

TRENDS = ("Declining", "Stable", "Improving", "Undetermined")


def _money(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def trend_label(delta: Column, usable: Column, threshold: float) -> Column:
    """Inclusive thresholds on the unrounded double change."""
    return (
        F.when(~F.coalesce(usable, F.lit(False)), F.lit("Undetermined"))
        .when(delta <= -threshold, F.lit("Declining"))
        .when(delta >= threshold, F.lit("Improving"))
        .otherwise(F.lit("Stable"))
    )


def customer_features(
    cardholders: DataFrame,
    activity: DataFrame,
    study_end: dt.date | None,
    payment_methods: list[str],
    config: WalletConfig,
) -> DataFrame:
    """Attributes, tenure, recency, RFM, mixes, lifetime share, half-window change and trend."""
    spend_columns = [
        "total",
        "abc",
        "h1_total",
        "h1_abc",
        "h2_total",
        "h2_abc",
        "frequency",
        "n_active_rows",
        "last_transaction_date",
        "grocery_spend",
        "electronics_spend",
        "other_spend",
        *["spend_" + method_column_name(m) for m in payment_methods],
    ]
    joined = cardholders.select(*CARDHOLDER_COLUMNS).join(
        activity.select("customer_id", *spend_columns), "customer_id", "left"
    )
    end = F.lit(study_end).cast("date")
    active_end = F.least(F.col("credit_card_closed_date"), end)
    tenure = F.datediff(active_end, F.col("credit_card_open_date")).cast("bigint")
    filled = joined.withColumns(
        {
            **{c: _money(c) for c in spend_columns if c.endswith(("total", "abc", "_spend")) or c.startswith("spend_")},
            "frequency": F.coalesce(F.col("frequency"), F.lit(0).cast("bigint")),
            "n_active_rows": F.coalesce(F.col("n_active_rows"), F.lit(0).cast("bigint")),
        }
    )
    monetary = F.col("total")
    share = guarded_share(F.col("abc"), monetary)
    flags = share_flags(monetary, F.col("abc"), share)
    delta, usable = half_window_columns()
    payment_columns = [
        guarded_share(F.col("spend_" + method_column_name(m)), monetary).alias(method_column_name(m))
        for m in payment_methods
    ]
    features = filled.select(
        *CARDHOLDER_COLUMNS,
        F.col("credit_card_closed_date").isNotNull().alias("is_churned"),
        active_end.alias("active_card_end_date"),
        tenure.alias("tenure_days"),
        F.col("last_transaction_date"),
        F.coalesce(F.datediff(end, F.col("last_transaction_date")).cast("bigint"), tenure).alias("recency_days"),
        F.col("frequency"),
        monetary.alias("monetary"),
        F.when(F.col("n_active_rows") > 0, monetary.cast("double") / F.col("n_active_rows"))
        .otherwise(F.lit(0.0))
        .alias("avg_ticket"),
        F.col("n_active_rows"),
        guarded_share(F.col("grocery_spend"), monetary).alias("grocery_pct"),
        guarded_share(F.col("electronics_spend"), monetary).alias("electronics_pct"),
        guarded_share(F.col("other_spend"), monetary).alias("other_pct"),
        *payment_columns,
        share.alias("sow_lifetime"),
        flags["use_for_bounded_features"].alias("use_for_bounded_features"),
        flags["is_abc_return_dominated"].alias("is_abc_return_dominated"),
        flags["is_cross_channel_return_skewed"].alias("is_cross_channel_return_skewed"),
        flags["sow_out_of_bounds"].alias("lifetime_sow_out_of_bounds"),
        delta,
        usable,
    )
    return features.withColumns(
        {
            "trend_status": trend_label(
                F.col("sow_h2_minus_h1"), F.col("use_half_window_delta_for_bounded_features"), config.trend_threshold
            ),
            "has_measurable_sow": F.col("sow_lifetime").isNotNull(),
            "is_dormant_cardholder": F.col("n_active_rows") == 0,
        }
    )


def tenure_and_recency(features: DataFrame) -> DataFrame:
    return features.select(
        "customer_id", "is_churned", "active_card_end_date", "tenure_days", "last_transaction_date", "recency_days"
    )


def rfm(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "frequency", "monetary", "avg_ticket", "n_active_rows")


def category_mix(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "grocery_pct", "electronics_pct", "other_pct")


def payment_mix(features: DataFrame, payment_methods: list[str]) -> DataFrame:
    return features.select("customer_id", *[method_column_name(m) for m in payment_methods])


def trend_status(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "sow_h2_minus_h1", "trend_status")


def check_reconciliation(features: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Customers whose monetary value differs from lifetime spend (exact decimals)."""
    return (
        features.select("customer_id", "monetary")
        .join(lifetime.select("customer_id", "lifetime_total_spend"), "customer_id", "inner")
        .where(~F.col("monetary").eqNullSafe(F.col("lifetime_total_spend")))
    )


def check_join_cardinality(block: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys that a feature block carries more than once (empty when many-to-one holds)."""
    return block.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def feature_flag_counts(features: DataFrame) -> DataFrame:
    """Cardholder counts per flag, population and trend; every measure has a row."""
    measures = {
        "bounded": F.col("use_for_bounded_features"),
        "return_dominated": F.col("is_abc_return_dominated"),
        "cross_channel_skewed": F.col("is_cross_channel_return_skewed"),
        "lifetime_out_of_bounds": F.col("lifetime_sow_out_of_bounds"),
        "usable_delta": F.col("use_half_window_delta_for_bounded_features"),
        "measurable": F.col("has_measurable_sow"),
        "dormant": F.col("is_dormant_cardholder"),
        "return_heavy": ~F.col("is_dormant_cardholder") & ~F.col("has_measurable_sow"),
        "churned": F.col("is_churned"),
        **{f"trend_{t.lower()}": F.col("trend_status") == F.lit(t) for t in TRENDS},
    }
    counts = features.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in measures.items()])
    return counts.unpivot([], list(measures), "measure", "customers")


def route_population(features: DataFrame) -> DataFrame:
    """Dormant first, then return-heavy (no defined share), else measurable."""
    population = (
        F.when(F.col("is_dormant_cardholder"), F.lit("Dormant"))
        .when(~F.col("has_measurable_sow"), F.lit("Return-Heavy/Anomalous"))
        .otherwise(F.lit("Measurable-SoW"))
    )
    rule = (
        F.when(F.col("is_dormant_cardholder"), F.lit("Dormant Cardholders"))
        .when(~F.col("has_measurable_sow"), F.lit("Return-Heavy/Anomalous"))
    )
    return features.select("customer_id", population.alias("segment_population"), rule.alias("rule_segment"))


def category_sow_by_trend(eligible: DataFrame, features: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Focal-card share of eligible spend per trend group and merchant category.

    Shows where customers whose share declined spend their money, next to the
    stable and improving ones. Spend is summed per customer and category first
    (map-side), so the join to the trend labels sees one row per pair.
    """
    net = F.col("net_amount")
    per_pair = eligible.groupBy("customer_id", "category_code").agg(
        F.sum(net).alias("_total"),
        F.sum(F.when(F.col("is_focal"), net).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("_abc"),
    )
    labelled = per_pair.join(features.select("customer_id", "trend_status"), "customer_id", "inner")
    sums = labelled.groupBy("trend_status", "category_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_total").cast(MONEY_SUM).alias("total_spend"),
        F.sum("_abc").cast(MONEY_SUM).alias("abc_spend"),
    )
    named = sums.join(category_codes.select("category_code", "category"), "category_code", "left")
    return named.select(
        "trend_status",
        "category_code",
        "category",
        "customers",
        "total_spend",
        "abc_spend",
        guarded_share(F.col("abc_spend"), F.col("total_spend")).alias("sow"),
    )
