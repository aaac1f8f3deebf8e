"""Spark session setup and default configuration."""

from pyspark.sql import SparkSession

from meteospark.workspace import is_local_mode

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site costs several JVM calls for each column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Readings compress tenfold, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The default settings affect performance only, not results."""
    builder = SparkSession.builder.appName("meteospark").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, 2 * spark.sparkContext.defaultParallelism
        )
    return spark
