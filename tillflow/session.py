"""Spark session creation and temporary configuration defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams keep adding files, which a query would miss if it reused a cached file listing.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Unlike the INT96 default, these timestamps have statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording call sites multiplies the cost of building each micro-batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session tuned for tillflow jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    _set_missing(spark, planning_settings(spark))
    return spark


def planning_settings(spark: SparkSession) -> dict[str, str]:
    """Return the query planning defaults that jobs use unless the session overrides them."""
    parallelism = str(max(16, 2 * spark.sparkContext.defaultParallelism))
    return {
        # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # File listing would otherwise launch one task per table directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # The default of 200 creates too many state stores for one machine, too few for a cluster.
        "spark.sql.shuffle.partitions": parallelism,
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _set_missing(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
