"""Batch jobs that write result tables.

Every table is written as a new version folder (see
:mod:`walletlens.sources.files`), so a rerun after a stop is safe and readers
never see a half-written table. Each job continues from the tables it has
just written, which cuts lineage: a lost executor re-reads a written table
instead of recomputing it from the raw feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from walletlens.config import WalletConfig
from walletlens.operators import evaluation as ev
from walletlens.operators import features as feat
from walletlens.operators import quality
from walletlens.operators import reports as rp
from walletlens.operators.insights import campaign_list as campaign_rows
from walletlens.operators.risk import decline_labels
from walletlens.plans import scoring
from walletlens.plans.ledger import Ledger, newest_entry
from walletlens.plans.risk import RiskRun
from walletlens.plans.run import WalletShareRun
from walletlens.plans.segmentation import SegmentationRun
from walletlens.plans.tables import TableWriter, csv_ready, csv_schema, from_csv
from walletlens.sources import files
from walletlens.sources.tables import RawTables, read_later_tables, read_raw_tables
from walletlens.session import require_checkpoint_dir

WALLET_INPUTS = ("transactions", "customers", "category_codes", "payment_codes")
WALLET_TABLES = [
    "valid_transactions",
    "quarantine_transactions",
    "clean_customers",
    "eligible_transactions",
    "sow_lifetime",
    "sow_half_window",
    "sow_monthly",
    "sow_quarterly",
    "customer_features",
    "join_drop_counts",
]


def default_output_root(spark: SparkSession) -> str:
    """Job output folder used when none is given: inside the shared checkpoint folder."""
    return os.path.join(require_checkpoint_dir(spark), "walletlens-output")


# ---------------------------------------------------------------- wallet share


def run_wallet_share(run: WalletShareRun, writer: TableWriter, expected_customers: int | None = None) -> DataFrame:
    """Validate, match, measure and build features; write the ten wallet-share
    tables and the customer quarantine.

    ``expected_customers``, when given, must equal the feature table's size.
    """

    seen = Observation()
    checked = run.checked.observe(seen, *run.raw_measures())
    valid = writer.put("valid_transactions", quality.valid_transactions(checked, run.config))
    run.adopt("raw_counts", seen.get)
    writer.put("quarantine_transactions", run.quarantine)
    run.checked.unpersist()
    cards = writer.put("clean_customers", run.cardholders)
    writer.put("quarantine_customers", quality.quarantine_customers(run.tables.customers))
    run.adopt("valid", valid)
    run.adopt("cardholders", cards)
    # The eligible rows are written whole, so the spend is summed from the same kept rows.
    run.adopt("spend_rows", run.enriched_full)
    # Each cardholder block joins at most one row per customer.
    for block in (cards, run.activity):
        if feat.check_join_cardinality(block).limit(1).count():
            raise RuntimeError("a customer block carries a customer more than once")
    run.adopt("eligible", writer.put("eligible_transactions", run.eligible, focal_rows=F.col("is_focal")))
    run.adopt("eligible_counts", writer.saved["eligible_transactions"].counts)
    lifetime = writer.put("sow_lifetime", run.sow_lifetime)
    writer.put("sow_half_window", run.sow_half_window)
    monthly = writer.put("sow_monthly", run.sow_monthly)
    run.adopt("sow_monthly", monthly)
    writer.put("sow_quarterly", run.sow_quarterly)
    features = writer.put("customer_features", run.features)
    if feat.check_reconciliation(features, lifetime).limit(1).count():
        raise RuntimeError("monetary value does not reconcile with lifetime spend")
    if expected_customers is not None and not quality.check_row_count(features, expected_customers).first()["matches"]:
        raise RuntimeError(f"the feature table does not have {expected_customers} rows")
    writer.put("join_drop_counts", run.join_drop_counts())
    run.adopt("features", features)
    return features


def wallet_share_job(
    spark: SparkSession,
    raw_dir: str,
    output_root: str,
    config: WalletConfig | None = None,
    fmt: str = "parquet",
    expected_customers: int | None = None,
) -> DataFrame:
    """Raw tables to the ten wallet-share tables; returns (table_name, rows)."""
    run = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    writer = TableWriter(spark, output_root, fmt)
    run_wallet_share(run, writer, expected_customers)
    result = writer.counts(WALLET_TABLES)
    run.release()
    return result


def stage_counts(run: WalletShareRun) -> DataFrame:
    """Rows, distinct customers and focal-card rows of each cleaning stage."""
    focal = run.payments.where(F.col("payment_method") == F.lit(run.config.focal_payment_method))
    focal = focal.select("payment_code", F.lit(True).alias("_focal"))
    stages = {
        "raw": run.tables.transactions,
        "valid": run.valid,
        "matched": run.enriched_full,
        "eligible": run.eligible_full,
    }
    counts = None
    for stage, rows in stages.items():
        part = (
            rows.select("customer_id", "payment_code")
            .join(focal, "payment_code", "left")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("customer_id").alias("customers"),
                F.count("_focal").alias("focal_rows"),
            )
            .select(F.lit(stage).alias("stage"), "rows", "customers", "focal_rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def csv_delivery_job(
    spark: SparkSession, delivery_dir: str, output_root: str, config: WalletConfig | None = None
) -> DataFrame:
    """Raw CSV deliveries to the ten wallet-share tables; returns the counts of each cleaning stage.

    The delivery's text is parsed once and written as typed tables, which all later steps read.
    """
    writer = TableWriter(spark, output_root)
    delivered = read_raw_tables(spark, delivery_dir, "csv")
    landed = {name: writer.put(f"delivered_{name}", getattr(delivered, name)) for name in WALLET_INPUTS}
    run = WalletShareRun(spark, RawTables(**landed), config)
    run_wallet_share(run, writer)
    counts = writer.put("stage_counts", stage_counts(run))
    run.release()
    return counts


# ---------------------------------------------------------------- segmentation


def run_segmentation(seg: SegmentationRun, writer: TableWriter) -> DataFrame:
    assignments = writer.put("segment_assignments", seg.assignments)
    writer.put("k_evaluation", seg.k_evaluation)
    every_k = None
    for k in sorted(seg.sweep.fits):
        part = seg.labelled(k).select("customer_id", F.lit(k).alias("k"), F.col("cluster_id").alias("fitted_cluster"))
        every_k = part if every_k is None else every_k.unionByName(part)
    writer.put("kmeans_assignments", every_k)
    writer.put("cluster_centers", seg.cluster_centers())
    scoring.save_clustering(seg, writer.root, writer.version)
    writer.put("segment_profiles", seg.segment_profiles())
    writer.put("segment_strategy", seg.segment_strategy())
    return assignments


def segmentation_job(
    spark: SparkSession, raw_dir: str, output_root: str, config: WalletConfig | None = None, fmt: str = "parquet"
) -> DataFrame:
    run = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    writer = TableWriter(spark, output_root, fmt)
    run_wallet_share(run, TableWriter(spark, output_root, fmt))
    run_segmentation(SegmentationRun(run), writer)
    run.release()
    return writer.counts(["segment_assignments", "k_evaluation", "segment_profiles", "segment_strategy"])


# ------------------------------------------------------------------------ risk


def run_decline_risk(risk: RiskRun, writer: TableWriter) -> tuple[DataFrame, DataFrame]:
    """Fit both models first; write the model tables only once both are done."""
    metrics = risk.model_metrics()
    coefficients = risk.logistic_coefficients()
    calibration = risk.calibration()
    scores = risk.risk_scores
    drivers = risk.top_drivers()
    scoring.save_risk_model(risk, writer.root, writer.version)
    writer.put("split", risk.split)
    writer.put("logistic_coefficients", coefficients)
    writer.put("calibration", calibration)
    writer.put_json("model_metrics", metrics)
    scores = writer.put("risk_scores", scores)
    drivers = writer.put("top_drivers", drivers)
    return scores, drivers


def decline_risk_job(
    spark: SparkSession, raw_dir: str, output_root: str, config: WalletConfig | None = None, fmt: str = "parquet"
) -> DataFrame:
    run = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    writer = TableWriter(spark, output_root, fmt)
    run_wallet_share(run, TableWriter(spark, output_root, fmt))
    run_decline_risk(RiskRun(run), writer)
    run.release()
    return writer.counts(["split", "logistic_coefficients", "calibration", "model_metrics", "risk_scores", "top_drivers"])


def segment_and_risk(assignments: DataFrame, scores: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every cardholder once: segment, cluster, risk score and top drivers (null when unlabelled)."""
    joined = assignments.join(scores, "customer_id", "left").join(drivers, "customer_id", "left")
    return joined.select(
        "customer_id",
        "segment_population",
        "cluster_id",
        "cluster_segment",
        "decline_risk_score",
        "top_shap_driver_1",
        "top_shap_driver_2",
        "top_shap_driver_3",
        "top_shap_impact_1",
        "top_shap_impact_2",
        "top_shap_impact_3",
    )


def check_segment_and_risk(combined: DataFrame, features: DataFrame, labels: DataFrame) -> None:
    """Every cardholder once; scores in [0, 1]; null scores exactly for unlabelled customers."""
    per_customer = combined.groupBy("customer_id").count().where(F.col("count") > 1).limit(1).count()
    if per_customer or combined.count() != features.count():
        raise RuntimeError("segment-and-risk must hold every cardholder exactly once")
    flagged = combined.join(labels.select("customer_id", F.lit(True).alias("_labelled")), "customer_id", "left")
    bad = flagged.where(
        (F.col("decline_risk_score") < 0)
        | (F.col("decline_risk_score") > 1)
        | (F.col("decline_risk_score").isNull() != F.col("_labelled").isNull())
    )
    if bad.limit(1).count():
        raise RuntimeError("risk scores must lie in [0, 1] and be null exactly for unlabelled customers")


def campaign_list(
    spark: SparkSession, raw_dir: str, output_root: str, config: WalletConfig | None = None
) -> DataFrame:
    """Segment every cardholder, rank them by decline risk and write the list with their offers."""
    run = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    scores = SegmentationRun(run).assignments.join(RiskRun(run).risk_scores, "customer_id", "left")
    writer = TableWriter(spark, output_root)
    scores = writer.put("campaign_scores", scores)
    result = writer.put("campaign_list", campaign_rows(scores, run.tables.segment_playbook))
    run.release()
    return result


def score_new_customers(
    spark: SparkSession, raw_dir: str, output_root: str, config: WalletConfig | None = None
) -> DataFrame:
    """Fit and save both models, then score the later cardholders from the saved models alone."""
    fitted = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    writer = TableWriter(spark, output_root)
    scoring.save_clustering(SegmentationRun(fitted), output_root, writer.version)
    scoring.save_risk_model(RiskRun(fitted), output_root, writer.version)
    fitted.release()
    later = WalletShareRun(spark, read_later_tables(spark, raw_dir), config)
    writer.put("new_quarantine_transactions", later.quarantine)
    writer.put("new_quarantine_customers", quality.quarantine_customers(later.tables.customers))
    features = writer.put("new_customer_features", later.features)
    later.release()
    return writer.put("new_customer_scores", scoring.score_customers(features, output_root))


SUPPORT_TABLES = ("quarantine_customers", "kmeans_assignments", "cluster_centers")


def full_run(
    spark: SparkSession,
    raw_dir: str,
    output_root: str,
    config: WalletConfig | None = None,
    resume: bool = False,
    last_step: str | None = None,
) -> DataFrame:
    """Raw tables to every result, each written as a header-CSV folder; metrics as JSON.

    The steps are wallet_share, segmentation, decline_risk and segment_and_risk;
    the run ends after ``last_step`` if one is named. With ``resume``, steps that
    an earlier run under ``output_root`` finished on the same rows and settings
    are kept, and only the others are computed. Returns (table_name, rows).
    """
    run = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    writer = run_steps(run, output_root, resume, last_step)
    run.release()
    # Tables kept for checking and later scoring are written, but are no results.
    return writer.counts([name for name in writer.saved if name not in SUPPORT_TABLES])


def run_steps(run: WalletShareRun, output_root: str, resume: bool, last_step: str | None = None) -> TableWriter:
    writer = TableWriter(run.spark, output_root, "csv")
    ledger = Ledger(run.spark, output_root, run.tables, run.config)
    every_input = (*WALLET_INPUTS, "segment_playbook")

    def combine() -> None:
        scores, drivers = writer.read("risk_scores"), writer.read("top_drivers")
        combined = writer.put("segment_and_risk", segment_and_risk(writer.read("segment_assignments"), scores, drivers))
        check_segment_and_risk(combined, run.features, decline_labels(run.features))

    steps = {
        "wallet_share": (WALLET_INPUTS, lambda: run_wallet_share(run, writer)),
        "segmentation": (every_input, lambda: run_segmentation(SegmentationRun(run), writer)),
        "decline_risk": (WALLET_INPUTS, lambda: run_decline_risk(RiskRun(run), writer)),
        "segment_and_risk": (every_input, combine),
    }
    if last_step is not None and last_step not in steps:
        raise ValueError(f"no step {last_step!r}; steps are {list(steps)}")
    for step, (inputs, compute) in steps.items():
        kept = ledger.finished(step, inputs) if resume else None
        if kept is None:
            earlier = set(writer.saved)
            compute()
            ledger.record(step, inputs, {name: t for name, t in writer.saved.items() if name not in earlier})
        else:
            writer.saved.update(kept)
        if step == "wallet_share":
            run.adopt("features", writer.read("customer_features"))
        if step == last_step:
            break
    return writer


def resume_stopped_run(
    spark: SparkSession, raw_dir: str, output_root: str, config: WalletConfig | None = None
) -> DataFrame:
    """Run up to the segmentation, go on in a second run, and tell which run computed each table.

    Returns (table_name, computed_in_run, rows).
    """
    full_run(spark, raw_dir, output_root, config, last_step="segmentation")
    run = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    writer = run_steps(run, output_root, resume=True)
    run.release()
    results = {name: table for name, table in writer.saved.items() if name not in SUPPORT_TABLES}
    rows = [(name, 2 if table.path.endswith(writer.version) else 1, table.counts["rows"]) for name, table in results.items()]
    return spark.createDataFrame(rows, "table_name string, computed_in_run int, rows bigint")


# --------------------------------------------------------------------- reports


def report_bundle(
    spark: SparkSession,
    features: DataFrame,
    segment_risk: DataFrame,
    output_root: str,
    fmt: str = "parquet",
    centroids: DataFrame | None = None,
) -> DataFrame:
    """All report tables from a feature table and a segment-and-score table.

    ``centroids`` (cluster_id, feature, centroid_z) replaces the computed matrix.
    """
    base = rp.report_base_table(features, segment_risk)
    missing = [c for c in rp.REQUIRED if c not in base.columns]
    if missing:
        raise ValueError(f"report base lacks {missing}")
    writer = TableWriter(spark, output_root, fmt)
    base = writer.put("report_base_table", base)
    scored = rp.scored_rows(base)
    ev.require_both_classes(scored)
    writer.put("segment_distribution", rp.segment_distribution(base))
    writer.put("segment_delta", rp.segment_delta(base))
    writer.put("roc_curve", ev.roc_curve(scored))
    writer.put("pr_curve", ev.pr_curve(scored))
    writer.put("lift_and_gains", ev.lift_and_gains(scored))
    centroids = writer.put("centroid_matrix", rp.centroid_matrix(base, supplied=centroids))
    writer.put("top_spread_features", rp.top_spread_features(centroids))
    projection = writer.put("pca_projection", rp.pca_projection(base))
    writer.put("pca_centroids", rp.pca_centroids(base, projection))
    return writer.counts(
        [
            "segment_distribution",
            "segment_delta",
            "roc_curve",
            "pr_curve",
            "lift_and_gains",
            "centroid_matrix",
            "top_spread_features",
            "pca_projection",
            "pca_centroids",
        ]
    )


def report_saved_run(spark: SparkSession, saved_root: str, centroids: DataFrame, output_root: str) -> DataFrame:
    """All report tables from what a full run saved under ``saved_root``; no model is fitted.

    ``centroids`` has one row per ``cluster_id`` and one column per feature; its
    values are reported as they are. Returns (table_name, rows).
    """
    saved = TableWriter(spark, saved_root, "csv")
    for step, name in (("wallet_share", "customer_features"), ("segment_and_risk", "segment_and_risk")):
        tables = newest_entry(spark, saved_root, step)[1]
        if name not in tables:
            raise FileNotFoundError(f"no finished run saved {name!r} under {saved_root!r}")
        saved.saved[name] = tables[name]
    features = [c for c in centroids.columns if c != "cluster_id"]
    long = centroids.unpivot("cluster_id", features, "feature", "centroid_z")
    return report_bundle(spark, saved.read("customer_features"), saved.read("segment_and_risk"), output_root, centroids=long)


# ---------------------------------------------------------------------- export


def export_results(spark: SparkSession, wallet_root: str, export_root: str) -> DataFrame:
    """Write each wallet-share table as a header-CSV folder and prove it reads back unchanged."""
    rows = []
    version = files.new_version_token()
    for name in WALLET_TABLES:
        table = files.read_latest(spark, wallet_root, name)
        path = files.write_csv_table(csv_ready(table), export_root, name, version)
        back = from_csv(files.read_csv_table(spark, path, csv_schema(table.schema)), table.schema)
        rows.append((name, *quality.compare_tables(table, back).first()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint, round_trip_equal boolean")


# ----------------------------------------------------------------------- audit


def run_audit(spark: SparkSession, raw_dir: str, output_root: str, config: WalletConfig | None = None) -> DataFrame:
    """Write the wallet-share tables and sum the run up as (metric, value) rows.

    Study period, drops, rows and focal-card rows of each cleaning stage (counted
    while the tables were written), flag and population counts, out-of-bounds
    rates, chosen k, segment count and model quality.
    """
    run = WalletShareRun(spark, read_raw_tables(spark, raw_dir), config)
    writer = TableWriter(spark, output_root)
    run_wallet_share(run, writer)
    out: list[tuple[str, str]] = [("study_start_date", str(run.bounds.start)), ("study_end_date", str(run.bounds.end))]
    out += [(k, str(v)) for k, v in writer.read("join_drop_counts").first().asDict().items()]
    focal = {stage: run.raw_counts[f"{stage}_focal_rows"] for stage in ("raw", "valid", "quarantined")}
    focal |= {"joined": run.bounds.focal_rows, "eligible": run.eligible_counts["focal_rows"]}
    out += [(f"{stage}_focal_rows", str(rows)) for stage, rows in focal.items()]
    out += [(r["measure"], str(r["customers"])) for r in feat.feature_flag_counts(run.features).collect()]
    for r in run.share_bounds_audit().collect():
        out.append((f"{r['grain']}_out_of_bounds_rate", repr(r["out_of_bounds_rate"])))
    seg = SegmentationRun(run)
    out.append(("selected_k", str(seg.selected_k)))
    out.append(("segments", str(seg.assignments.select("cluster_segment").distinct().count())))
    risk = RiskRun(run)
    metrics = risk.model_metrics().first().asDict()
    out += [(k, repr(v)) for k, v in metrics.items()]
    out.append(("scored_customers", str(risk.risk_scores.count())))
    run.release()
    return spark.createDataFrame(out, "metric string, value string")
