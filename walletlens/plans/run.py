"""One wallet-share run over a set of raw tables.

:class:`WalletShareRun` builds every intermediate frame lazily, once, and
persists (memory, spilling to disk) only the frames that several outputs
reuse: the matched rows (they also give the study bounds), the per-customer activity aggregate and the feature table. A persisted frame
is recomputed from its lineage if an executor is lost. Jobs that write tables
cut the lineage by writing and reading back instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.operators import features as feat
from walletlens.operators import prepare, quality, wallet
from walletlens.operators.broadcast import checked_small, collect_bounded
from walletlens.sources.tables import RawTables, read_raw_tables


class WalletShareRun:
    """Validated data, wallet share at every grain and the feature table."""

    def __init__(self, spark: SparkSession, tables: RawTables, config: WalletConfig | None = None):
        self.spark = spark
        self.tables = tables
        self.config = config or WalletConfig()
        self._persisted: list[DataFrame] = []

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, config: WalletConfig | None = None) -> "WalletShareRun":
        return cls(spark, read_raw_tables(spark, data_dir), config)

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def adopt(self, name: str, frame: DataFrame) -> None:
        """Use ``frame`` (for example a table just written and read back) as
        this run's ``name`` step, so later steps read it instead of recomputing."""
        self.__dict__[name] = frame

    def release(self) -> None:
        """Drop every frame this run persisted."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ------------------------------------------------------------- lookups

    @cached_property
    def _lookups(self):
        """Both lookups, persisted and counted once against the broadcast bound."""
        limit = self.config.max_broadcast_rows
        categories = self.tables.category_codes.select("category_code", "category")
        payments = self.tables.payment_codes.select("payment_code", "payment_method")
        return checked_small(categories, limit), checked_small(payments, limit)

    @staticmethod
    def _hinted(df: DataFrame, small: bool) -> DataFrame:
        return F.broadcast(df) if small else df

    @cached_property
    def payment_methods(self) -> list[str]:
        """Payment method labels in code order; each becomes a payment-mix column."""
        payments, _ = self._lookups[1]
        rows = collect_bounded(payments.orderBy("payment_code"), self.config.max_broadcast_rows, "payment_codes")
        return [r["payment_method"] for r in rows]

    @cached_property
    def category_keys(self) -> DataFrame:
        categories, small = self._lookups[0]
        keys = categories.select("category_code").where(F.col("category_code").isNotNull()).distinct()
        return self._hinted(keys, small)

    @cached_property
    def payment_keys(self) -> DataFrame:
        payments, small = self._lookups[1]
        keys = payments.select("payment_code").where(F.col("payment_code").isNotNull()).distinct()
        return self._hinted(keys, small)

    @cached_property
    def categories(self) -> DataFrame:
        return self._hinted(*self._lookups[0])

    @cached_property
    def payments(self) -> DataFrame:
        return self._hinted(*self._lookups[1])

    # ---------------------------------------------------------- validation

    @cached_property
    def focal_codes(self) -> list[int]:
        """Payment codes of the focal card."""
        payments, _ = self._lookups[1]
        focal = payments.where(F.col("payment_method") == F.lit(self.config.focal_payment_method)).select("payment_code")
        return [r["payment_code"] for r in collect_bounded(focal, self.config.max_broadcast_rows, "focal payment codes")]

    def _checked_once(self) -> DataFrame:
        by_id = quality.transactions_by_id(self.tables.transactions, self.focal_codes)
        return quality.with_validity(by_id, self.category_keys, self.payment_keys)

    @cached_property
    def checked(self) -> DataFrame:
        """One row per transaction id with its check results, kept for runs that also need conflicts or counts."""
        return self._keep(self._checked_once())

    @cached_property
    def conflicts(self) -> DataFrame:
        # Where nothing else needs the checked rows, the ids and fingerprints are enough.
        checked = self.__dict__.get("checked")
        by_id = quality.transactions_by_id(self.tables.transactions) if checked is None else checked
        return quality.conflicting_ids(by_id, self.config)

    @cached_property
    def valid(self) -> DataFrame:
        # Where nothing else needs the checked rows, they are not kept, and only the columns in use travel.
        checked = self.__dict__.get("checked")
        return quality.valid_transactions(self._checked_once() if checked is None else checked, self.config)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_transactions(
            self.tables.transactions, self.conflicts, self.category_keys, self.payment_keys
        )

    @cached_property
    def customer_status(self) -> DataFrame:
        return self._keep(quality.customer_status(self.tables.customers))

    @cached_property
    def cardholders(self) -> DataFrame:
        return quality.clean_customers(self.customer_status)

    # ------------------------------------------------------------ matching

    @cached_property
    def hot_customers(self) -> list:
        """Customers holding at least ``hot_key_share`` of the raw rows, whose ids alone are read for this."""
        return prepare.hot_keys(self.tables.transactions, "customer_id", self.config.hot_key_share)

    def _matched_once(self) -> DataFrame:
        return prepare.enrich_transactions(
            self.valid,
            self.cardholders,
            self.categories,
            self.payments,
            self.config.focal_payment_method,
            self.hot_customers,
        )

    @cached_property
    def enriched_full(self) -> DataFrame:
        """Matched rows with all columns, kept for runs that return or write single transactions."""
        return self._keep(self._matched_once())

    @cached_property
    def spend_rows(self) -> DataFrame:
        """Matched rows with what sums of spend need; ids and load times, most of a row, are left behind."""
        full = self.__dict__.get("enriched_full")
        return self._keep(self._matched_once().select(*prepare.SPEND_COLUMNS)) if full is None else full

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_full.select(*prepare.ENRICHED_COLUMNS)

    @cached_property
    def bounds(self) -> prepare.StudyBounds:
        return prepare.study_bounds(self.spend_rows)

    @cached_property
    def eligible_full(self) -> DataFrame:
        """Eligible rows, with the lookup codes kept for portfolio views."""
        return prepare.eligible_transactions(self.spend_rows, self.bounds)

    @cached_property
    def eligible(self) -> DataFrame:
        return prepare.eligible_transactions(self.enriched_full, self.bounds).select(*prepare.ELIGIBLE_COLUMNS)

    @staticmethod
    def raw_measures() -> list[Column]:
        """Raw, valid and quarantined rows, and how many of each were paid with the focal card, as aggregates of ``checked``."""
        valid, rows, focal = F.col("is_valid"), F.col("raw_rows"), F.col("focal_rows")
        measures = {
            "raw_rows": F.sum(rows),
            "raw_focal_rows": F.sum(focal),
            "valid_rows": F.count_if(valid),
            "valid_focal_rows": F.count_if(valid & (focal > 0)),
            "quarantined_rows": F.sum(F.when(~valid, rows)),
            "quarantined_focal_rows": F.sum(F.when(~valid, focal)),
        }
        return [F.coalesce(measure, F.lit(0)).alias(name) for name, measure in measures.items()]

    @cached_property
    def raw_counts(self) -> dict[str, int]:
        return self.checked.agg(*self.raw_measures()).first().asDict()

    @cached_property
    def eligible_counts(self) -> dict[str, int]:
        counts = F.count(F.lit(1)).alias("rows"), F.count_if("is_focal").alias("focal_rows")
        return self.eligible_full.agg(*counts).first().asDict()

    def join_drop_counts(self) -> DataFrame:
        """Row and customer counts at each cleaning stage, as one row.

        A valid row is either matched to its one cardholder or dropped, so the
        dropped rows need no join of their own.
        """
        status = self.customer_status.agg(
            F.count_if(F.col("status") == "dropped").alias("dropped"), F.count_if(F.col("status") == "clean").alias("clean")
        ).first()
        raw, bounds = self.raw_counts, self.bounds
        row = {
            "raw_rows": raw["raw_rows"],
            "valid_rows": raw["valid_rows"],
            "quarantined_rows": raw["quarantined_rows"],
            "dropped_customers": status["dropped"],
            "dropped_rows": raw["valid_rows"] - bounds.rows,
            "joined_rows": bounds.rows,
            "eligible_rows": self.eligible_counts["rows"],
            "cardholders": status["clean"],
        }
        return self.spark.createDataFrame([tuple(row.values())], ", ".join(f"{name} bigint" for name in row))

    # --------------------------------------------------------------- share

    @cached_property
    def activity(self) -> DataFrame:
        return self._keep(
            wallet.customer_activity(self.spend_rows, self.bounds, self.payment_methods, self.config)
        )

    @cached_property
    def windows(self) -> DataFrame:
        return wallet.observed_windows(self.activity)

    @cached_property
    def sow_lifetime(self) -> DataFrame:
        return wallet.sow_lifetime(self.activity)

    @cached_property
    def sow_half_window(self) -> DataFrame:
        return wallet.sow_half_window(self.activity)

    @cached_property
    def month_panel(self) -> DataFrame:
        return wallet.month_panel(self.windows, self.config)

    @cached_property
    def sow_monthly(self) -> DataFrame:
        return self._keep(wallet.sow_monthly(self.month_panel, wallet.monthly_spend(self.eligible_full)))

    @cached_property
    def sow_quarterly(self) -> DataFrame:
        return wallet.sow_quarterly(self.sow_monthly)

    def portfolio_sow_by_month(self) -> DataFrame:
        return wallet.portfolio_sow_by_month(self.eligible_full)

    def portfolio_sow_by_category(self) -> DataFrame:
        return wallet.portfolio_sow_by_category(self.eligible_full, self.tables.category_codes)

    def portfolio_sow_by_fiscal_quarter(self) -> DataFrame:
        return wallet.portfolio_sow_by_fiscal_quarter(self.sow_quarterly)

    def share_bounds_audit(self) -> DataFrame:
        return wallet.share_bounds_audit(self.sow_lifetime, self.sow_half_window, self.sow_monthly, self.sow_quarterly)

    # ------------------------------------------------------------ features

    @cached_property
    def features(self) -> DataFrame:
        return self._keep(
            feat.customer_features(
                self.cardholders, self.activity, self.bounds.end, self.payment_methods, self.config
            )
        )
