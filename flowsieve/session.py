"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "flowsieve",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # One sketch per site and day exceeds Spark's 128-group threshold for sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Per-IP and per-record streaming state can exceed the heap, so store it on disk in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults, overridden by `extra_conf`."""
    spark = SparkSession.builder.config(
        map={**STARTUP_SETTINGS, **(extra_conf or {})}
    ).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default whose config key is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
