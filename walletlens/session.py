"""Session settings the library relies on, and checkpoint-folder lookup."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Settings every session running these jobs should have: adaptive execution
# (runtime re-planning, partition coalescing and skew-join splitting, which
# handles a cardholder holding a large share of all rows), UTC session time
# and Arrow transfer for the few pandas-backed stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of raw transactions.

    Shuffles start with about one partition per 256 MB of input (at least two
    per core) and adaptive execution coalesces the small ones; scan splits are
    256 MB; streaming state lives in RocksDB so that the per-id state of a
    long-running stream does not sit on the JVM heap.
    """
    partitions = max(2 * cores, input_bytes // (256 << 20))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def build_local_session(
    app_name: str = "walletlens", cores: str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session for development and tests (no web UI).

    Python workers of a local session inherit this process's environment, so
    the package folder is put on their path. On a cluster, ship the package
    with ``--py-files`` instead.
    """
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_ROOT not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([_PACKAGE_ROOT, *paths])
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.maxPlanStringLength", str(1 << 20))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder. A cluster must name a shared one in
    ``spark.checkpoint.dir``; only a local-mode session, whose executors share
    this machine's disk, gets a fresh folder of its own when none is set."""
    found = checkpoint_dir(spark)
    if found:
        return found
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="walletlens-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a frame reading it.

    Used at customer-level boundaries reused by many later steps: it keeps
    query plans small and lets a lost executor's work be re-read rather than
    recomputed from the raw transactions.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
