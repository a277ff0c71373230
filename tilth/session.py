"""Spark session setup for the CLI, and helpers for reading any session's configuration."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let tasks that write to only a few partitions skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # With the 4 MB default, all small input files have about the same cost, so the largest end up in one task.
    "spark.sql.files.openCostInBytes": "64k",
    # With the 1 MB default, a small batch is coalesced into one task, which writes dozens of partitions serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a season of daily partitions serially is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
}


def start_session(
    app_name: str = "tilth", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and shuffle partitions via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONFIG, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative if broadcasts are turned off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    size, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(size) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
