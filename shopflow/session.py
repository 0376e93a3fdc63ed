"""A Spark session configured for the shop's jobs.

Adaptive execution re-plans joins from measured sizes (broadcasting only sides that really
are small), splits skewed shuffle partitions and coalesces small ones. Timestamps are
``timestamp_ntz`` throughout, so the session time zone is pinned to UTC for date functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle and scan partitions of about 256 MB: few enough tasks for 100 TB inputs, small
    # enough to stay in executor memory; adaptive execution merges smaller ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Spark drops the checkpoint files it wrote for this application once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "shopflow") -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    session = builder.getOrCreate()
    if session.sparkContext.master.startswith("local"):
        # One machine lists folders faster with few listing tasks than with the cluster
        # default of 10,000 (which suits many executors).
        cores = session.sparkContext.defaultParallelism
        session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(8 * cores))
    return session
