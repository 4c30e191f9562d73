"""Named queries: each takes a Spark session and a data folder holding the raw
tables (``transactions``, ``customers``, ``category_codes``, ``payment_codes``
and optionally ``segment_playbook`` as Parquet) and returns a DataFrame.

They are thin: each builds a :class:`WalletShareRun` (or a job on top of it)
and selects one output, so every query runs the whole plan over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlens.operators import features as feat
from walletlens.operators import quality
from walletlens.plans.run import WalletShareRun
from walletlens.sources.tables import read_raw_tables


def _run(spark: SparkSession, data_dir: str) -> WalletShareRun:
    return WalletShareRun.from_dir(spark, data_dir)


# ------------------------------------------------------------------- checks


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_ids(read_raw_tables(spark, data_dir).transactions)


def check_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_positive_amount(read_raw_tables(spark, data_dir).transactions)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_raw_tables(spark, data_dir)
    return quality.check_foreign_keys(t.transactions, t.category_codes, t.payment_codes)


def check_conditional_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_conditional_null(read_raw_tables(spark, data_dir).transactions)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(read_raw_tables(spark, data_dir).transactions)


def check_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_raw_tables(spark, data_dir)
    return quality.check_date_formats(t.transactions, t.customers)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_raw_tables(spark, data_dir)
    return quality.check_primary_key(t.customers, t.category_codes, t.payment_codes)


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return feat.check_reconciliation(run.features, run.sow_lifetime)


# -------------------------------------------------------------- preparation


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).valid


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).quarantine


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_customers(read_raw_tables(spark, data_dir).customers)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).cardholders


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).enriched


def study_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).bounds.as_frame(spark)


def eligible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).eligible


def join_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).join_drop_counts()


# -------------------------------------------------------------------- share


def observed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).windows


def month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).month_panel


def sow_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).sow_lifetime


def sow_half_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).sow_half_window


def sow_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).sow_monthly


def sow_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).sow_quarterly


def portfolio_sow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).portfolio_sow_by_month()


def portfolio_sow_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).portfolio_sow_by_category()


def portfolio_sow_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).portfolio_sow_by_fiscal_quarter()


def share_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).share_bounds_audit()


# ----------------------------------------------------------------- features


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).features


def tenure_and_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tenure_and_recency(_run(spark, data_dir).features)


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rfm(_run(spark, data_dir).features)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.category_mix(_run(spark, data_dir).features)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return feat.payment_mix(run.features, run.payment_methods)


def trend_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.trend_status(_run(spark, data_dir).features)


def feature_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_flag_counts(_run(spark, data_dir).features)


def route_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.route_population(_run(spark, data_dir).features)


# ------------------------------------------------------------- segmentation


def _segmentation(spark: SparkSession, data_dir: str):
    from walletlens.plans.segmentation import SegmentationRun

    return SegmentationRun(_run(spark, data_dir))


def clustering_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmentation(spark, data_dir).matrix


def winsor_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmentation(spark, data_dir).winsor_bounds_approx()


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmentation(spark, data_dir).sweep.summary(spark)


def k_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmentation(spark, data_dir).k_evaluation


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmentation(spark, data_dir).cluster_centers()


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segmentation(spark, data_dir).assignments


def decline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.operators.risk import decline_labels as labels

    return labels(_run(spark, data_dir).features)


# --------------------------------------------------------------------- risk


def _risk(spark: SparkSession, data_dir: str):
    from walletlens.plans.risk import RiskRun

    return RiskRun(_run(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).split


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).encoded_long()


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).logistic_scores()


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).logistic_coefficients()


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).boosted_scores


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).risk_scores


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).contributions


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).top_drivers()


def driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).driver_importance()


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk(spark, data_dir).model_metrics()


def approx_active_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.operators.wallet import approx_active_customers_monthly as approx

    return approx(_run(spark, data_dir).eligible_full)


# --------------------------------------------------------------------- jobs


def wallet_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.wallet_share_job(spark, data_dir, jobs.default_output_root(spark))


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.segmentation_job(spark, data_dir, jobs.default_output_root(spark))


def decline_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.decline_risk_job(spark, data_dir, jobs.default_output_root(spark))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.full_run(spark, data_dir, jobs.default_output_root(spark))


def segment_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs
    from walletlens.plans.risk import RiskRun
    from walletlens.plans.segmentation import SegmentationRun

    run = _run(spark, data_dir)
    risk = RiskRun(run)
    return jobs.segment_and_risk(SegmentationRun(run).assignments, risk.risk_scores, risk.top_drivers())


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    root = jobs.default_output_root(spark)
    jobs.wallet_share_job(spark, data_dir, root)
    return jobs.export_results(spark, root, root + "-csv")


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.run_audit(spark, data_dir, jobs.default_output_root(spark))


def category_sow_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return feat.category_sow_by_trend(run.eligible_full, run.features, run.tables.category_codes)


def campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.campaign_list(spark, data_dir, jobs.default_output_root(spark))


def score_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.score_new_customers(spark, data_dir, jobs.default_output_root(spark))


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletlens.plans import jobs

    return jobs.resume_stopped_run(spark, data_dir, jobs.default_output_root(spark))
