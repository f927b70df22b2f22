"""A SparkSession tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Scheduled jobs run unattended, so don't open a Spark UI port by default.
    "spark.ui.enabled": "false",
    # Capturing the Python call site for every expression takes longer than planning a report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates about as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    # Let a task hold a sketch per country or genre before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with library defaults and `settings`."""
    if spark := SparkSession.getActiveSession():
        return spark
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
