"""A Spark session tuned for the lake. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One company or city can dominate a fact table, so splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full pipeline run generates far more classes than the default cache size of 100, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs, and artifact isolation would make each streaming query recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under spark-submit; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("jobmart").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
