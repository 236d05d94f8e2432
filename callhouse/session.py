"""SparkSession configuration for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Long-running streams checkpoint in every micro-batch; let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each load generates more classes than the default codegen cache holds, and runs every minute.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Written row counts arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording the Python call site of every Column operation slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from cluster config."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
