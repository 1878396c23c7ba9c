"""SparkSession setup for the CLI and accessors for the library's configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Optional tuning; the library's results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("tallyworks")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured in-memory size, in bytes, for broadcasting a table.

    Return -1 to disable broadcasting if Spark's automatic broadcast joins are disabled.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get("spark.tallyworks.broadcastBytes", str(64 * 2**20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a join key is considered hot and is salted."""
    return int(spark.conf.get("spark.tallyworks.hotKeyRows", "100000"))


def get_large_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a compressed feed file is too large for a single task."""
    return int(spark.conf.get("spark.tallyworks.largeFileBytes", str(256 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
