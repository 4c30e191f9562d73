"""Matching valid transactions to cardholders and fixing the study period.

The study period runs from the first to the last spend day *after* the
customer match, so rows of unknown, dropped or quarantined customers never
move it. Only rows inside the card's active period count as spend.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_type",
    "net_amount",
    "txn_count",
    "category",
    "payment_method",
    "is_focal",
    "fiscal_year",
    "fiscal_month",
    "fiscal_quarter",
    "credit_card_open_date",
    "credit_card_closed_date",
]

# Tasks that share the rows of one hot customer.
_HOT_PARTS = 64

# What sums of spend per customer, period, category or payment method need.
SPEND_COLUMNS = [
    "customer_id",
    "transaction_date",
    "net_amount",
    "txn_count",
    "category_code",
    "payment_code",
    "category",
    "payment_method",
    "is_focal",
    "credit_card_open_date",
    "credit_card_closed_date",
]

ELIGIBLE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "active_card_end_date",
    "net_amount",
    "txn_count",
    "category",
    "payment_method",
    "is_focal",
    "fiscal_year",
    "fiscal_month",
    "fiscal_quarter",
]


@dataclass(frozen=True)
class StudyBounds:
    """First and last spend day of the study, and the matched rows that they were taken from."""

    start: dt.date | None
    end: dt.date | None
    rows: int = 0
    focal_rows: int = 0

    def as_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.start, self.end)], "study_start_date date, study_end_date date"
        )


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Numeric keys carried by at least ``min_share`` of the rows (never more than 1 / min_share keys).

    In sorted order, the rows of such a key cover one of any quantiles that lie
    closer together than its share. So the keys at sketched quantiles are the
    only candidates, and only these are counted; no key has to be shuffled.
    """
    rows = df.where(F.col(key).isNotNull())
    steps = int(2 / min_share) + 1
    points = [i / steps for i in range(steps + 1)]
    candidates = rows.agg(F.percentile_approx(key, points, 10 * steps).alias("k")).first()["k"]
    if not candidates:
        return []
    candidate = F.when(F.col(key).isin(sorted(set(candidates))), F.col(key)).alias("k")
    counts = {r["k"]: r["n"] for r in rows.groupBy(candidate).agg(F.count(F.lit(1)).alias("n")).collect()}
    least = min_share * sum(counts.values())
    return [k for k, n in counts.items() if k is not None and n >= least]


def match_cardholders(valid: DataFrame, cards: DataFrame, hot: list) -> DataFrame:
    """Inner join of rows with cardholders on ``customer_id``, read once however skewed.

    The rows of each of the few hot customers are spread over many tasks, and
    their card row is copied to each; adaptive skew-join splitting still covers
    moderately heavy customers.
    """
    if not hot:
        return valid.join(cards, "customer_id", "inner")
    is_hot = F.col("customer_id").isin(hot)
    part = F.pmod(F.xxhash64("transaction_id", "transaction_date"), F.lit(_HOT_PARTS)).cast("int")
    every_part = F.sequence(F.lit(0), F.lit(_HOT_PARTS - 1))
    rows = valid.withColumn("_part", F.when(is_hot, part).otherwise(0))
    copies = cards.withColumn("_part", F.explode(F.when(is_hot, every_part).otherwise(F.array(F.lit(0)))))
    return rows.join(copies, ["customer_id", "_part"], "inner").drop("_part")


def enrich_transactions(
    valid: DataFrame,
    cardholders: DataFrame,
    categories: DataFrame,
    payments: DataFrame,
    focal_method: str,
    hot_customers: list | None = None,
) -> DataFrame:
    """Valid rows of known cardholders with labels, the focal flag and card dates.

    The two lookups arrive size-checked (see
    :func:`walletlens.operators.broadcast.checked_small`). The codes are kept
    for the portfolio-by-category view.
    """
    cards = cardholders.select("customer_id", "credit_card_open_date", "credit_card_closed_date")
    return (
        match_cardholders(valid, cards, list(hot_customers or []))
        .join(categories.select("category_code", "category"), "category_code", "left")
        .join(payments.select("payment_code", "payment_method"), "payment_code", "left")
        .withColumn("is_focal", F.coalesce(F.col("payment_method") == F.lit(focal_method), F.lit(False)))
    )


def study_bounds(enriched: DataFrame) -> StudyBounds:
    """Collect the two bounds and the row counts (one aggregate row) to the driver."""
    day = F.col("transaction_date")
    return StudyBounds(*enriched.agg(F.min(day), F.max(day), F.count(F.lit(1)), F.count_if("is_focal")).first())


def active_card_end(study_end: dt.date | None):
    """The earlier of the close date and the study end (the study end while open)."""
    return F.least(F.col("credit_card_closed_date"), F.lit(study_end).cast("date"))


def eligible_transactions(enriched: DataFrame, bounds: StudyBounds) -> DataFrame:
    """Rows dated between the open date and the active card end, both included."""
    return enriched.withColumn("active_card_end_date", active_card_end(bounds.end)).where(
        F.col("transaction_date").between(F.col("credit_card_open_date"), F.col("active_card_end_date"))
    )
