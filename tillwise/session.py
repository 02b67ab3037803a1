"""SparkSession builders with tuned defaults. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ADAPTIVE_ENABLED_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    ADAPTIVE_ENABLED_KEY: "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, files are cheap to open, renames are atomic, and throughput matters more than
# GC pauses.
_LOCAL_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int | str = "*",
    driver_memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session in local mode."""
    resource_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
    }
    return build_session({**_LOCAL_SPARK_CONF, **resource_conf, **(settings or {})})


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
