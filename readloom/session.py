"""SparkSession setup with the configuration the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reads compress well and are expensive to process per stored byte, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The jobs consist of many short stages, so per-stage planning overhead is significant.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Loopback TCP between Spark and its Python workers can deadlock when the buffers fill in both directions. Unix socket
# paths have a length limit that some cluster managers' temp directories exceed, so this is opt-in on clusters.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect performance only, not results."""
    builder = SparkSession.builder.appName("readloom").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=settings or {}).getOrCreate()
