"""SparkSession creation and configuration."""

import sys

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # The next two settings let jobs and micro-batches reuse already compiled generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_JIT_METHOD_SIZE_LIMIT = 8000


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("barcast").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local session with the JVM tuned for throughput rather than short GC pauses."""
    jvm_options = "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m"
    if sys.platform == "linux":
        jvm_options += " -XX:+UseTransparentHugePages"
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    return get_session(f"local[{cores}]", local_settings | (settings or {}))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Configure Spark to split generated methods that are too large for the JIT compiler.

    Wide expressions otherwise run as interpreted bytecode, three times slower. Results are not
    affected, and a user-configured value is not overridden.
    """
    if spark.conf.get(_METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(_METHOD_LIMIT_SETTING, _JIT_METHOD_SIZE_LIMIT)
