"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution coalesces small shuffle partitions, splits
# skewed join partitions and switches joins at runtime; UTC keeps date arithmetic free of
# daylight-saving gaps; ANSI mode makes integer overflow and impossible dates fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # target size of a shuffle partition after coalescing or skew splitting
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoints written by the surrogate-key and ordered operators are removed by Spark once the
    # DataFrames that use them are gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (the distinct month-customer pairs of the monthly trend) lives off-heap in RocksDB
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starmart", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with RECOMMENDED_CONF plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or the ``spark.checkpoint.dir`` setting."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; only when none is set, use ``fallback``.

    ``fallback`` must be a folder every executor can reach (the warehouse root, for instance).
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)  # Spark creates the folder on the cluster's file system
    return spark.sparkContext.getCheckpointDir()
