"""SparkSession configuration for loanloom jobs."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Filtering joins rely on adaptive query execution (AQE) to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up the checkpoints left by searches (examples) and boosted model fits (residuals).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature table alone exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for each expression slows query planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "loanloom") -> SparkSession.Builder:
    """Return a session builder configured with ``SPARK_CONFIG``.

    The caller is responsible for setting the master, memory and checkpoint directory.
    """
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
