"""SparkSession creation and configuration for this library's jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These affect only performance, never results, and do not override values already set on the session.
TUNING_DEFAULTS = {
    # Invoice lines compress about 10x, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Static configuration that must be set before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, and a per-session class loader slows down code generation for every plan.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}

MAX_CONCURRENT_JOBS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in _filter_unset_settings(
        spark, TUNING_DEFAULTS | (local_defaults if is_local(spark) else {})
    ).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``defaults`` not already set on the session, and unset them on exit."""
    missing = _filter_unset_settings(spark, defaults)
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
