"""SparkSession creation with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and memory usage, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by a hot patient or code key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows contain whole notes, so the default batch size of 10,000 could exhaust a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    # The larger jobs exceed the default cache size of 100 generated classes, and reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "chartloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
