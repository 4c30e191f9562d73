"""Share of wallet at four grains and the portfolio views built on them.

``customer_activity`` is the one wide per-customer aggregate over the matched
transactions. It carries the card window, lifetime and half-window spend,
RFM inputs and category/payment sums, so the lifetime, half-window and
feature tables need no further pass over transactions. Its partial
aggregation runs map-side, so a customer holding a large share of all rows
sends one row per task into the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.functions.fiscal import fiscal_month, fiscal_quarter, fiscal_year
from walletlens.functions.share import guarded_share, share_flags
from walletlens.functions.text import method_column_name
from walletlens.operators.prepare import StudyBounds, active_card_end

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

WINDOW_COLUMNS = [
    "customer_id",
    "credit_card_open_date",
    "credit_card_closed_date",
    "active_card_end_date",
    "observed_active_start_date",
    "observed_active_end_date",
    "has_observed_active_window",
    "observed_active_window_days",
]


def _zero(dtype: str = MONEY) -> Column:
    return F.lit(0).cast(dtype)


def with_spend_parts(rows: DataFrame) -> DataFrame:
    """Add ``net_amount`` cut into its whole units and the rest, for :func:`spend_sum`."""
    net, units = F.col("net_amount"), F.col("net_amount").cast("bigint")
    return rows.withColumns({"_units": units, "_rest": (net - units.cast(MONEY)).cast("decimal(8,2)")})


def spend_sum(condition: Column) -> Column:
    """Exact spend of the rows that meet ``condition``, 0 when none does.

    Whole units and the rest are each summed as plain 8-byte numbers, which is
    several times faster than summing long decimals and takes a fraction of
    their room in a shuffle.
    """
    units = F.sum(F.when(condition, F.col("_units")).otherwise(F.lit(0).cast("bigint")))
    rest = F.sum(F.when(condition, F.col("_rest")).otherwise(_zero("decimal(8,2)")))
    return (units.cast("decimal(20,0)") + rest).cast(MONEY_SUM)


def customer_activity(
    enriched: DataFrame, bounds: StudyBounds, payment_methods: list[str], config: WalletConfig
) -> DataFrame:
    """One row per customer with at least one matched transaction.

    Columns: the card dates and observed window; ``total``/``abc`` spend and
    the same per window half; ``frequency``, ``n_active_rows``,
    ``last_transaction_date``; category bucket sums and one sum per payment
    method (named as the payment-mix column). All sums are over eligible rows
    only and are exact decimals, 0 when there is none.
    """
    end = active_card_end(bounds.end)
    start = F.greatest(F.col("credit_card_open_date"), F.lit(bounds.start).cast("date"))
    day = F.col("transaction_date")
    eligible = day.between(F.col("credit_card_open_date"), end)
    in_h1 = F.lit(2) * F.datediff(day, start) <= F.datediff(end, start)
    focal = F.col("is_focal")
    category = F.col("category")
    is_grocery = F.coalesce(category == F.lit(config.grocery_category), F.lit(False))
    is_electronics = F.coalesce(category == F.lit(config.electronics_category), F.lit(False))
    aggregates = [
        F.max("credit_card_open_date").alias("credit_card_open_date"),
        F.max("credit_card_closed_date").alias("credit_card_closed_date"),
        spend_sum(eligible & in_h1).alias("h1_total"),
        spend_sum(eligible & in_h1 & focal).alias("h1_abc"),
        spend_sum(eligible & ~in_h1).alias("h2_total"),
        spend_sum(eligible & ~in_h1 & focal).alias("h2_abc"),
        F.sum(F.when(eligible, F.col("txn_count")).otherwise(F.lit(0).cast("bigint"))).alias("frequency"),
        F.count_if(eligible).alias("n_active_rows"),
        F.max(F.when(eligible, day)).alias("last_transaction_date"),
        spend_sum(eligible & is_grocery).alias("grocery_spend"),
        spend_sum(eligible & is_electronics).alias("electronics_spend"),
    ]
    for method in payment_methods:
        hit = F.coalesce(F.col("payment_method") == F.lit(method), F.lit(False))
        aggregates.append(spend_sum(eligible & hit).alias("spend_" + method_column_name(method)))
    per_customer = with_spend_parts(enriched).groupBy("customer_id").agg(*aggregates)
    # Every eligible row lies in one half of the window and in one category bucket.
    total = F.col("h1_total") + F.col("h2_total")
    sums = {
        "total": total,
        "abc": F.col("h1_abc") + F.col("h2_abc"),
        "other_spend": total - F.col("grocery_spend") - F.col("electronics_spend"),
    }
    return add_observed_window(per_customer.withColumns({c: v.cast(MONEY_SUM) for c, v in sums.items()}), bounds)


def add_observed_window(per_customer: DataFrame, bounds: StudyBounds) -> DataFrame:
    """Card period cut to the study period, a non-empty flag and its length in days."""
    end = active_card_end(bounds.end)
    start = F.greatest(F.col("credit_card_open_date"), F.lit(bounds.start).cast("date"))
    has_window = F.coalesce(start <= end, F.lit(False))
    return per_customer.withColumns(
        {
            "active_card_end_date": end,
            "observed_active_start_date": start,
            "observed_active_end_date": end,
            "has_observed_active_window": has_window,
            "observed_active_window_days": F.when(has_window, F.datediff(end, start) + 1)
            .otherwise(0)
            .cast("bigint"),
        }
    )


def observed_windows(activity: DataFrame) -> DataFrame:
    return activity.select(*WINDOW_COLUMNS)


def _share_block(total: str, abc: str, prefix: str, share_name: str) -> list[Column]:
    share = guarded_share(F.col(abc), F.col(total))
    flags = share_flags(F.col(total), F.col(abc), share)
    return [
        F.col(total).cast(MONEY_SUM).alias(f"{prefix}total_spend"),
        F.col(abc).cast(MONEY_SUM).alias(f"{prefix}abc_spend"),
        share.alias(share_name),
        *[flag.alias(prefix + name) for name, flag in flags.items()],
    ]


def sow_lifetime(activity: DataFrame) -> DataFrame:
    """Lifetime spend, focal spend, share and flags per transacting customer."""
    return activity.select(*WINDOW_COLUMNS, *_share_block("total", "abc", "lifetime_", "sow_lifetime")).withColumnsRenamed(
        {
            "lifetime_is_abc_return_dominated": "is_abc_return_dominated",
            "lifetime_is_cross_channel_return_skewed": "is_cross_channel_return_skewed",
            "lifetime_use_for_bounded_features": "use_for_bounded_features",
            "lifetime_sow_out_of_bounds": "sow_out_of_bounds",
        }
    )


def half_window_columns() -> list[Column]:
    """Shares of the two window halves, their change and whether it is usable."""
    h1 = guarded_share(F.col("h1_abc"), F.col("h1_total"))
    h2 = guarded_share(F.col("h2_abc"), F.col("h2_total"))
    h1_bounded = share_flags(F.col("h1_total"), F.col("h1_abc"), h1)["use_for_bounded_features"]
    h2_bounded = share_flags(F.col("h2_total"), F.col("h2_abc"), h2)["use_for_bounded_features"]
    return [
        (h2 - h1).alias("sow_h2_minus_h1"),
        (h1_bounded & h2_bounded).alias("use_half_window_delta_for_bounded_features"),
    ]


def sow_half_window(activity: DataFrame) -> DataFrame:
    """Share per window half. H1 holds days with 2 * (day - start) <= window span."""
    start = F.col("observed_active_start_date")
    span = F.datediff(F.col("observed_active_end_date"), start)
    midpoint = F.when(
        F.col("has_observed_active_window"),
        F.timestamp_add("HOUR", span * F.lit(12), start.cast("timestamp_ntz")),
    )
    return activity.select(
        "customer_id",
        midpoint.alias("active_window_midpoint"),
        *_share_block("h1_total", "h1_abc", "h1_", "sow_h1"),
        *_share_block("h2_total", "h2_abc", "h2_", "sow_h2"),
        *half_window_columns(),
    )


def month_panel(windows: DataFrame, config: WalletConfig) -> DataFrame:
    """Customer x calendar month for every month touched by a non-empty window.

    The panel of one customer is bounded by the number of months in the study
    period, so the explode never multiplies a hot key by more than that.
    """
    first = F.trunc("observed_active_start_date", "month")
    last = F.trunc("observed_active_end_date", "month")
    start = config.fiscal_year_start_month
    months = windows.where(F.col("has_observed_active_window")).select(
        "customer_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return months.withColumns(
        {
            "month_end": F.last_day("month_start"),
            "fiscal_year": fiscal_year(F.col("month_start"), start),
            "fiscal_month": fiscal_month(F.col("month_start"), start),
        }
    ).withColumn("fiscal_quarter", fiscal_quarter(F.col("fiscal_month"))).select(
        "customer_id", "month_start", "month_end", "fiscal_year", "fiscal_month", "fiscal_quarter"
    )


def monthly_spend(eligible: DataFrame) -> DataFrame:
    """Eligible spend per customer and calendar month (sparse)."""
    month = F.trunc("transaction_date", "month").alias("month_start")
    return with_spend_parts(eligible).groupBy("customer_id", month).agg(
        spend_sum(F.lit(True)).alias("monthly_total"),
        spend_sum(F.col("is_focal")).alias("monthly_abc"),
    )


def sow_monthly(panel: DataFrame, spend: DataFrame) -> DataFrame:
    """Dense monthly share: idle months have zero spend and a null share."""
    total = F.coalesce(F.col("monthly_total"), _zero(MONEY_SUM)).cast(MONEY_SUM)
    abc = F.coalesce(F.col("monthly_abc"), _zero(MONEY_SUM)).cast(MONEY_SUM)
    joined = panel.join(spend, ["customer_id", "month_start"], "left").withColumns(
        {"monthly_total_spend": total, "monthly_abc_spend": abc}
    )
    share = guarded_share(F.col("monthly_abc_spend"), F.col("monthly_total_spend"))
    return joined.select(
        "customer_id",
        "month_start",
        "month_end",
        "fiscal_year",
        "fiscal_month",
        "fiscal_quarter",
        "monthly_total_spend",
        "monthly_abc_spend",
        share.alias("sow_month"),
        F.coalesce((share < 0) | (share > 1), F.lit(False)).alias("sow_out_of_bounds"),
    )


def sow_quarterly(monthly: DataFrame) -> DataFrame:
    """Ratio of summed monthly spend per customer and fiscal quarter."""
    sums = monthly.groupBy("customer_id", "fiscal_year", "fiscal_quarter").agg(
        F.sum("monthly_total_spend").cast(MONEY_SUM).alias("quarterly_total_spend"),
        F.sum("monthly_abc_spend").cast(MONEY_SUM).alias("quarterly_abc_spend"),
    )
    share = guarded_share(F.col("quarterly_abc_spend"), F.col("quarterly_total_spend"))
    return sums.select(
        "customer_id",
        "fiscal_year",
        "fiscal_quarter",
        "quarterly_total_spend",
        "quarterly_abc_spend",
        share.alias("sow_quarter"),
        F.coalesce((share < 0) | (share > 1), F.lit(False)).alias("sow_out_of_bounds"),
    )


# ------------------------------------------------------------------ portfolio


def _portfolio_sums(df: DataFrame, *keys: Column | str) -> DataFrame:
    net = F.col("net_amount")
    return df.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum(net).cast(MONEY_SUM).alias("total_spend"),
        F.sum(F.when(F.col("is_focal"), net).otherwise(_zero())).cast(MONEY_SUM).alias("abc_spend"),
    )


def portfolio_sow_by_month(eligible: DataFrame) -> DataFrame:
    sums = _portfolio_sums(eligible, F.trunc("transaction_date", "month").alias("month_start"))
    return sums.select(
        "month_start",
        "active_customers",
        "total_spend",
        "abc_spend",
        guarded_share(F.col("abc_spend"), F.col("total_spend")).alias("sow"),
    )


def portfolio_sow_by_category(eligible: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Every lookup category, with zero spend where no eligible row falls."""
    sums = _portfolio_sums(eligible, "category_code")
    joined = category_codes.select("category_code", "category").join(sums, "category_code", "left")
    total = F.coalesce(F.col("total_spend"), _zero(MONEY_SUM))
    abc = F.coalesce(F.col("abc_spend"), _zero(MONEY_SUM))
    return joined.select(
        "category_code",
        "category",
        F.coalesce(F.col("active_customers"), F.lit(0).cast("bigint")).alias("active_customers"),
        total.alias("total_spend"),
        abc.alias("abc_spend"),
        guarded_share(abc, total).alias("sow"),
    )


def _rate(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")).otherwise(F.lit(0.0))


def portfolio_sow_by_fiscal_quarter(quarterly: DataFrame) -> DataFrame:
    sums = quarterly.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("customer_quarters"),
        F.count("sow_quarter").alias("defined_shares"),
        F.count_if(F.col("sow_out_of_bounds")).alias("out_of_bounds"),
        F.sum("quarterly_total_spend").cast(MONEY_SUM).alias("total_spend"),
        F.sum("quarterly_abc_spend").cast(MONEY_SUM).alias("abc_spend"),
    )
    return sums.select(
        "fiscal_year",
        "fiscal_quarter",
        "customer_quarters",
        "defined_shares",
        "out_of_bounds",
        "total_spend",
        "abc_spend",
        guarded_share(F.col("abc_spend"), F.col("total_spend")).alias("sow"),
        _rate(F.col("out_of_bounds"), F.col("defined_shares")).alias("out_of_bounds_rate"),
    )


def share_bounds_audit(lifetime: DataFrame, half: DataFrame, monthly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Defined and out-of-bounds share counts at each grain."""

    def grain(df: DataFrame, name: str, share: str) -> DataFrame:
        value = F.col(share)
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(value).alias("defined_shares"),
            F.count_if((value < 0) | (value > 1)).alias("out_of_bounds"),
        ).select(
            F.lit(name).alias("grain"),
            "rows",
            "defined_shares",
            "out_of_bounds",
            _rate(F.col("out_of_bounds"), F.col("defined_shares")).alias("out_of_bounds_rate"),
        )

    return (
        grain(lifetime, "lifetime", "sow_lifetime")
        .unionByName(grain(half, "h1", "sow_h1"))
        .unionByName(grain(half, "h2", "sow_h2"))
        .unionByName(grain(monthly, "month", "sow_month"))
        .unionByName(grain(quarterly, "quarter", "sow_quarter"))
    )


def approx_active_customers_monthly(eligible: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct active cardholders per month (HyperLogLog++ sketches,
    merged map-side), for feeds too large for exact distinct counts."""
    return eligible.groupBy(F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", relative_error).alias("active_customers_approx")
    )
