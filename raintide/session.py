"""SparkSession configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Artifact isolation gives each stream its own class loader, forcing it to recompile generated
    # code. The jobs add no artifacts that need isolating.
    "spark.sql.artifact.isolation.enabled": "false",
    # Large enough to cache all of a job's generated classes for reuse in its next batch or cycle.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults.

    Omit ``master`` when running under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("raintide").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
