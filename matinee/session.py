"""SparkSession builders. All operators also work with a caller-provided session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # With any lower limit, Spark checks the batch size after every row, doubling transfer time for narrow rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Iterative jobs plan hundreds of stages while executors sit idle. Avoid capturing a call site for every
    # expression, formatting the plan after every stage, and recompiling code evicted from the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs use a single session, and a per-session class loader forces remote class lookups during executor codegen.
    "spark.sql.artifact.isolation.enabled": "false",
}


def job_session(job_name: str) -> SparkSession:
    """A session whose master, resources and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(f"matinee {job_name}")
        .config(map=SETTINGS)
        .getOrCreate()
    )


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        # Task launch overhead is negligible in local mode, so even small partitions are worth running in parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Every sort and aggregation first zeroes a memory page, which by default is far larger than a local partition.
        "spark.buffer.pageSize": "2m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("matinee")
    return builder.config(map=SETTINGS | local_settings).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL ``settings``, without overriding any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
